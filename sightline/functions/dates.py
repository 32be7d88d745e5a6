"""Dates, times of day and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.functions._col import col

# Capitalised Spanish month names, January to December.
MONTH_NAMES = ["Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio",
               "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre"]

# Season labels: Dec-Feb, Mar-May, Jun-Aug, Sep-Nov.
WINTER, SPRING, SUMMER, AUTUMN = "Invierno", "Primavera", "Verano", "Otoño"

# Time-of-day bands of the local hour.
BAND_DAY, BAND_AFTERNOON, BAND_NIGHT = "Dia", "Tarde", "Noche"


def parse_utc_timestamp(c) -> Column:
    """Drop ' UTC', trim, and read 'year-month-day hour:minute:second'.

    Unpadded fields are allowed; anything else, such as a '+0200' suffix,
    gives NULL.
    """
    text = F.trim(F.replace(col(c), F.lit(" UTC"), F.lit("")))
    return F.try_to_timestamp(text, F.lit("yyyy-M-d H:m:s"))


def parse_date_multi(ts_date, text) -> Column:
    """The timestamp's date when there is one, else the text read by its shape.

    'DD/MM/YYYY' and 'YYYY/MM/DD' are recognised by their layout, anything
    else is read as an ISO date. Impossible dates such as 31/02/2024 give NULL.
    """
    t = col(text)
    by_shape = (F.when(t.like("__/__/____"), F.try_to_date(t, "dd/MM/yyyy"))
                .when(t.like("____/__/__"), F.try_to_date(t, "yyyy/MM/dd"))
                .otherwise(F.try_to_date(t, "yyyy-MM-dd")))
    return F.coalesce(col(ts_date), by_shape)


def time_text(ts) -> Column:
    """The time of day as 'HH:mm:ss' text."""
    return F.date_format(col(ts), "HH:mm:ss")


def local_hour(date, time_text_col) -> Column:
    """Approximate local hour: UTC + 2 from April to October, else UTC + 1, mod 24.

    Summer time is taken from the month alone, and the date does not roll over
    at local midnight. NULL without a time.
    """
    hour = F.substring(col(time_text_col), 1, 2).try_cast("int")
    offset = F.when(F.month(col(date)).between(4, 10), F.lit(2)).otherwise(F.lit(1))
    return F.pmod(hour + offset, F.lit(24))


def time_band(hour) -> Column:
    """7-14 'Dia', 15-20 'Tarde', everything else including NULL 'Noche'."""
    h = col(hour)
    return (F.when(h.between(7, 14), F.lit(BAND_DAY))
            .when(h.between(15, 20), F.lit(BAND_AFTERNOON))
            .otherwise(F.lit(BAND_NIGHT)))


def season(date) -> Column:
    """Meteorological season of the month, in Spanish."""
    m = F.month(col(date))
    return (F.when(m.isin(12, 1, 2), F.lit(WINTER))
            .when(m.isin(3, 4, 5), F.lit(SPRING))
            .when(m.isin(6, 7, 8), F.lit(SUMMER))
            .when(m.isin(9, 10, 11), F.lit(AUTUMN)))


def day_of_week(date) -> Column:
    """Sunday 0 through Saturday 6."""
    return F.dayofweek(col(date)) - 1


def month_name(date) -> Column:
    """Spanish month name of the date."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(col(date)))

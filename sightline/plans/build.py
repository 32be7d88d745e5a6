"""The model as one lazily built graph of tables.

``Build`` wires the cleaning, normalised and mart functions together from a
set of source DataFrames. Each table is built once per ``Build``; with a
``change`` of a store every table is written there on first use and read back, so
downstream tables start from stored files. Sightings and species history then
continue what the store holds, and the facts follow the stored sightings.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from threading import RLock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sightline.functions.text import norm
from sightline.operators import history as hist
from sightline.operators.incremental import DuplicateKeyError, assert_unique
from sightline.operators.quality import watch
from sightline.operators.table_store import Change, with_place
from sightline.plans import checks, cleaning, loads, marts, model
from sightline.sources.io import load_tables

# Default clocks: the census as-of date and the history capture time.
DEFAULT_AS_OF = "2026-12-31"
DEFAULT_RUN_TS = "2027-01-01 00:00:00"
# Tables that are written at the same time; most are small and leave a cluster idle.
TABLES_AT_ONCE = 6


class Build:
    def __init__(self, spark: SparkSession, sources: dict[str, DataFrame],
                 as_of: str = DEFAULT_AS_OF, run_ts: str = DEFAULT_RUN_TS,
                 change: Change | None = None):
        self.spark = spark
        self.src = sources
        self.as_of = as_of
        self.run_ts = run_ts
        self.change = change
        # Whether stored sightings are continued; they may lack late rows that the sources have.
        self.continues = change is not None and loads.TABLE in change.now.tables
        self._memo: dict[str, DataFrame] = {}
        self.watched: dict[str, Observation] = {}  # row-level checks of the tables written here
        self._locks: dict[str, RLock] = defaultdict(RLock)

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str, **kw) -> "Build":
        return cls(spark, load_tables(spark, root), **kw)

    def _get(self, name: str, fn: Callable[[], DataFrame]) -> DataFrame:
        with self._locks[name]:  # a table that another thread is building is waited for
            if name not in self._memo:
                df = fn()
                if self.change is not None and name in PUBLISHED and name != loads.TABLE:
                    df, seen = watch(df, name, checks.ALL_CHECKS)
                    if name == "clean_sightings":  # stored by id range, which the sightings made from it keep
                        df = self.change.put(name, with_place(df, loads.ID_RANGE), loads.ID_RANGE)
                    else:
                        df = self.change.put(name, df)
                    if seen:
                        self.watched[name] = seen
                self._memo[name] = df
            return self._memo[name]

    def all_tables(self) -> tuple[dict[str, DataFrame], set[str]]:
        """Every table that can be built, and the names of those that repeated keys keep from being built."""
        def make(name: str) -> DataFrame | None:
            try:
                return getattr(self, name)()
            except DuplicateKeyError:
                return None

        with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
            made = dict(zip(PUBLISHED, pool.map(make, PUBLISHED)))
        return {k: v for k, v in made.items() if v is not None}, {k for k, v in made.items() if v is None}

    # Silver: cleaning
    def clean_sightings(self):
        clean = loads.clean_by_range if self.change else cleaning.clean_sightings
        return self._get("clean_sightings", lambda: clean(self.src["observaciones"]))

    def clean_areas(self):
        return self._get("clean_areas", lambda: cleaning.clean_areas(self.src["areas"]))

    def clean_catalog(self):
        return self._get("clean_catalog", lambda: cleaning.clean_catalog(self.src["catalogo"]))

    def clean_census(self):
        return self._get("clean_census", lambda: cleaning.clean_census(self.src["censos"], self.as_of))

    # Silver: normalised model
    def regions(self):
        return self._get("regions", lambda: model.regions(self.src["provincia_ccaa"]))

    def provinces(self):
        return self._get("provinces", lambda: model.provinces(self.src["provincia_ccaa"], self.regions()))

    def conservation_statuses(self):
        return self._get("conservation_statuses",
                         lambda: model.conservation_statuses(self.src["estado_conservacion"]))

    def threat_types(self):
        return self._get("threat_types", lambda: model.threat_types(self.src["tipo_amenaza"]))

    def taxon_classes(self):
        return self._get("taxon_classes", lambda: model.taxon_classes(self.clean_catalog()))

    def taxon_families(self):
        return self._get("taxon_families",
                         lambda: model.taxon_families(self.clean_catalog(), self.taxon_classes()))

    def migration_types(self):
        return self._get("migration_types", lambda: model.migration_types(self.clean_catalog()))

    def cites_appendices(self):
        return self._get("cites_appendices", lambda: model.cites_appendices(self.clean_catalog()))

    def organisations(self):
        return self._get("organisations",
                         lambda: model.organisations(self.clean_areas(), self.clean_census()))

    def species(self):
        return self._get("species", lambda: model.species(
            self.clean_catalog(), self.taxon_families(), self.conservation_statuses(),
            self.migration_types(), self.cites_appendices()))

    def species_threats(self):
        return self._get("species_threats",
                         lambda: model.species_threats(self.species(), self.threat_types()))

    def protected_areas(self):
        return self._get("protected_areas", lambda: model.protected_areas(
            self.clean_areas(), self.provinces(), self.organisations()))

    def locations(self):
        return self._get("locations", lambda: model.locations(self.clean_sightings(), self.provinces()))

    def placed_sightings(self):
        """The stored sightings as this build continues them, with the place that the sources now give each."""
        return self._get("placed_sightings", lambda: loads.load_in_place(self.change, self.clean_sightings(), self.species()))

    def sightings(self):
        def make():
            if self.continues:
                self.placed_sightings()
                return self.change.read(loads.TABLE)
            rows = model.sightings(self.clean_sightings(), self.species())
            return loads.load_sightings(self.change, rows, self.species()) if self.change else rows
        return self._get("sightings", make)

    def population_census(self):
        return self._get("population_census", lambda: model.population_census(
            self.clean_census(), self.species(), self.provinces(), self.organisations()))

    def species_history(self, previous: DataFrame | None = None):
        """The history after capturing the species table into ``previous``, or into the stored one (none: a new history)."""
        def make():
            before = self.change.read("species_history") if self.change else previous
            cur = self.species().drop("amenaza_raw")
            assert_unique(cur, ["nombre_cientifico"], "species history capture")
            return hist.scd2_capture(before, cur, "nombre_cientifico",
                                     model.TRACKED_SPECIES_COLUMNS, self.run_ts)
        return self._get("species_history", make)

    # Gold
    def dim_region(self):
        return self._get("dim_region", lambda: marts.dim_region(self.regions()))

    def dim_place(self):
        return self._get("dim_place", lambda: marts.dim_place(self.provinces(), self.regions()))

    def dim_date(self):
        return self._get("dim_date", lambda: marts.dim_date(self.sightings()))

    def dim_protected_area(self):
        return self._get("dim_protected_area", lambda: marts.dim_protected_area(
            self.protected_areas(), self.provinces(), self.regions(), self.organisations()))

    def dim_species(self):
        return self._get("dim_species", lambda: marts.dim_species(
            hist.scd2_current(self.species_history()), self.taxon_families(), self.taxon_classes(),
            self.conservation_statuses(), self.migration_types(), self.cites_appendices()))

    def dim_census_species(self):
        return self._get("dim_census_species", lambda: marts.dim_census_species(
            self.dim_species(), self.population_census()))

    def fact_sightings(self):
        def make():
            if self.continues:
                return marts.fact_sightings(self.placed_sightings(), self.provinces(), self.protected_areas())
            # A name that matches two species would repeat the fact's key; the small species table tells.
            assert_unique(self.species().select(norm("nombre_cientifico").alias("nombre_cientifico")),
                          ["nombre_cientifico"], "species names of the sightings fact")
            return marts.fact_sightings_from_clean(
                self.clean_sightings(), self.species(), self.provinces(), self.protected_areas())
        return self._get("fact_sightings", make)

    def fact_annual_census(self):
        return self._get("fact_annual_census", lambda: marts.fact_annual_census(
            self.population_census(), self.provinces(), self.regions()))

    def catalogued_sightings(self):
        return self._get("catalogued_sightings", lambda: marts.catalogued_sightings(
            self.clean_sightings(), self.species(), self.provinces()))

    def presence_triples(self):
        if self.continues:  # the fact holds the catalogued stored sightings, with a province where they are located
            return self._get("presence_triples", lambda: marts.presence_triples_from_clean(
                self.fact_sightings().withColumn("__has_loc", F.lit(True)), self.population_census(), self.provinces()))
        return self._get("presence_triples", lambda: marts.presence_triples_from_clean(
            self.catalogued_sightings(), self.population_census(), self.provinces()))

    def fact_diversity(self):
        return self._get("fact_diversity", lambda: marts.fact_diversity(
            self.presence_triples(), self.species(), self.conservation_statuses()))

    def species_described(self):
        """The current species table with lookup names, as the dimension shows them."""
        return self._get("species_described", lambda: marts.dim_species(
            self.species(), self.taxon_families(), self.taxon_classes(),
            self.conservation_statuses(), self.migration_types(), self.cites_appendices()))

    def species_status(self):
        """Distinct (id_especie, current national status code)."""
        return self._get("species_status", lambda: marts.species_codes(
            self.species(), self.conservation_statuses()))


SILVER_TABLES = ["clean_sightings", "clean_areas", "clean_catalog", "clean_census", "regions",
                 "provinces", "conservation_statuses", "threat_types", "taxon_classes",
                 "taxon_families", "migration_types", "cites_appendices", "organisations", "species",
                 "species_threats", "protected_areas", "locations", "sightings", "population_census",
                 "species_history"]
GOLD_TABLES = ["dim_region", "dim_place", "dim_date", "dim_protected_area", "dim_species",
               "dim_census_species", "fact_sightings", "fact_annual_census", "fact_diversity"]
PUBLISHED = SILVER_TABLES + GOLD_TABLES


def table_inventory(spark: SparkSession, tables: dict[str, DataFrame], folders: dict[str, str]) -> DataFrame:
    """(tabla, capa, ruta, filas) for every table of the model.

    Tables missing from ``tables`` could not be built and have neither path nor count.
    """
    counts = [df.agg(F.lit(name).alias("tabla"), F.count(F.lit(1)).alias("filas")) for name, df in tables.items()]
    known = spark.createDataFrame([(n, "silver" if n in SILVER_TABLES else "gold", folders.get(n)) for n in PUBLISHED],
                                  "tabla string, capa string, ruta string")
    return known.join(reduce(DataFrame.unionByName, counts), "tabla", "left").select("tabla", "capa", "ruta", "filas")

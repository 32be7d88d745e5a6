"""Known licence texts and notices, by SPDX identifier. Long texts lie in ``license_files``, named by their identifier."""

from __future__ import annotations

from importlib.resources import files
from itertools import product

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""

_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""

LICENSES: list[tuple[str, str]] = [
    ("MIT", f"""MIT License
Copyright (c) <year> <copyright holders>
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
{_WARRANTY}"""),
    ("ISC", f"""ISC License
Copyright (c) <year> <owner>
{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.
{_ISC_WARRANTY}"""),
    ("0BSD", f"""BSD Zero Clause License
Copyright (c) <year> <owner>
{_ISC_GRANT}.
{_ISC_WARRANTY}"""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:"""

_BSD_CONDITIONS = [
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.""",
    """Neither the name of {owner} nor the names of its contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""]

_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE {holders} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE {holder} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""


def _bsd_texts() -> list[tuple[str, str]]:
    """The BSD licences of two and three clauses as they are in use: with or without title and numbers, by either holder."""
    texts = []
    for clauses, titled, numbered, (owner, holders, holder) in product((2, 3), (True, False), (True, False), [
            ("the copyright holder", "COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"), ("the University", "REGENTS", "REGENTS")]):
        conditions = [f"{n}. {c}" if numbered else f"* {c}" for n, c in enumerate(_BSD_CONDITIONS[:clauses], 1)]
        title = [f"BSD {clauses}-Clause License"] if titled else []
        texts.append((f"BSD-{clauses}-Clause", "\n".join([*title, _BSD_START, *conditions, _BSD_WARRANTY]).replace(
            "{owner}", owner).replace("{holders}", holders).replace("{holder}", holder)))
    return texts


def known_licenses() -> list[tuple[str, str]]:
    """All known texts and notices. Texts with an appendix on their use are there with and without it."""
    known, end = LICENSES + _bsd_texts(), "END OF TERMS AND CONDITIONS"
    for file in files(__package__).joinpath("license_files").iterdir():
        text = file.read_text("utf-8")
        known.append((file.name.removesuffix(".txt"), text))
        if end in text:
            known.append((file.name.removesuffix(".txt"), text[:text.index(end) + len(end)]))
    return known

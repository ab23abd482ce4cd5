"""Texts of public licences and of usual licence notices, with SPDX identifiers.

Whole texts lie in ``licence_texts``, one file per licence and wording (``ID.txt``, ``ID_2.txt``).
"""

from __future__ import annotations

import re
from itertools import product
from pathlib import Path

TEXTS = Path(__file__).with_name("licence_texts")

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

KNOWN = [
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

# Names that notices call a licence by.
_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}
_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
for _id in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"):
    _family, _version = _id.split("-")
    _numbers = {_version, _version.removesuffix(".0")}
    _NAMES[_id] = [f"{_GNU[_family]}{how}{n}" for how in (", version ", " v", " ") for n in sorted(_numbers)]
_OPENINGS = ["Licensed", "Released", "Distributed", "This work is licensed", "This project is licensed", "This software is licensed", "This program is licensed"]

_MPL_2_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at {}://mozilla.org/MPL/2.0/."
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""
_GNU_HEADER = "This {what} is free software{stop} you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation{either} version {n} of the License, or (at your option) any later version."


def _wordings(text: str) -> set[str]:
    """A licence with and without its title, its appendix, and its blank copyright lines."""
    untitled = text.strip().partition("\n\n")[2]
    terms = re.compile(r"(END OF TERMS AND CONDITIONS).*", re.DOTALL)
    blank = re.compile(r"(?im)^.*copyright.*(?:\byear\b|yyyy|19yy).*$")
    return {
        blank.sub("", part) if filled else part
        for whole, cut, filled in product((text, untitled), (False, True), (False, True))
        for part in [terms.sub(r"\1", whole) if cut else whole]
    }


def known_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of all whole texts, standard headers and notices."""
    known = [*KNOWN, ("Apache-2.0", _APACHE_HEADER), *[("MPL-2.0", _MPL_2_HEADER.format(s)) for s in ("http", "https")]]
    for path in sorted(TEXTS.glob("*.txt")):
        known += [(path.stem.partition("_")[0], wording) for wording in sorted(_wordings(path.read_text(encoding="utf-8")))]
    for licence, names in _NAMES.items():
        known += [(licence, f"{opening} under the {name}.") for opening in _OPENINGS for name in names]
        family, _, version = licence.partition("-")
        if family in _GNU:
            known += [(licence, f"SPDX-License-Identifier: {licence}{end}") for end in ("-only", "-or-later", "+")]
            for what, either in product(("program", "library", "file", "software"), ("; either", ", either")):
                known.append((licence, _GNU_HEADER.format(what=what, stop=";", name=_GNU[family], either=either, n=version.removesuffix(".0"))))
        known.append((licence, f"SPDX-License-Identifier: {licence}"))
    return known

"""Licence texts and notices for the default catalog."""

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

# Standard texts of short licences and file headers, excluding copyright lines.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{endorsement}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

LICENCE_WORDINGS = {
    "0BSD": _ISC.format(condition=""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(endorsement=""),
    "BSD-3-Clause": _BSD.format(endorsement=_BSD_ENDORSEMENT),
    "GPL-2.0": _GPL_HEADER.format(version=2),
    "GPL-3.0": _GPL_HEADER.format(version=3),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
}

# Long licences whose full texts are bundled in the ``licence_texts`` directory.
FULL_TEXT_LICENCES = (
    "Apache-2.0",
    "CC0-1.0",
    "GPL-2.0",
    "GPL-3.0",
    "LGPL-3.0",
    "MPL-2.0",
)

# Licence categories, ordered from least to most restrictive.
TERMS = ("permissive", "copyleft", "noncommercial", "reserved")

# SPDX identifier -> (terms, full name).
LICENCES = {
    "0BSD": ("permissive", "BSD Zero Clause License"),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License"),
    "CC-BY-4.0": (
        "permissive",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "noncommercial",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("permissive", "CC0 1.0 Universal"),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3"),
    "ISC": ("permissive", "ISC License"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3"),
    "MIT": ("permissive", "MIT License"),
    "MPL-2.0": ("copyleft", "Mozilla Public License, version 2.0"),
}

_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
    "This content is",
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")
_NOTICE_ARTICLES = ("", "the", "the terms of the")
_ALL_RIGHTS_RESERVED = "All rights reserved."

# Many copies end at this marker and omit the appendix on how to apply the licence.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"


def iter_licence_texts() -> Iterator[tuple[str, str, str]]:
    """Yield ``(licence, terms, text)`` for full texts, standard texts with common headings, and common notices."""
    yield "All-Rights-Reserved", "reserved", _ALL_RIGHTS_RESERVED
    for licence, (terms, title) in LICENCES.items():
        names = (licence, f"{licence} License", title)
        mentions = [f"a {title}", *map(" ".join, product(_NOTICE_ARTICLES, names))]
        texts = [
            f"{subject} {verb} under {mention}"
            for subject, verb, mention in product(
                _NOTICE_SUBJECTS, _NOTICE_VERBS, mentions
            )
        ]
        texts += [f"License: {name}" for name in names]
        texts += [
            f"SPDX-License-Identifier: {licence}{suffix}"
            for suffix in ("", "-only", "-or-later")
        ]
        if licence in LICENCE_WORDINGS:
            headings = ("", title, f"The {title}", f"The {title} ({licence})")
            texts += map(
                "\n".join,
                product(
                    headings, ("", _ALL_RIGHTS_RESERVED), [LICENCE_WORDINGS[licence]]
                ),
            )
        if licence in FULL_TEXT_LICENCES:
            full_text = (
                files(__package__) / "licence_texts" / f"{licence}.txt"
            ).read_text(encoding="utf-8")
            texts += dict.fromkeys(
                [full_text, "".join(full_text.partition(_END_OF_TERMS)[:2])]
            )
        yield from ((licence, terms, text) for text in texts)

"""Name and notice templates used to detect common licenses."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that assigns ``label`` to spans matching with at least ``min_similarity``.

    ``is_shared`` marks text that also appears in another license, verbatim or nearly so.
    """

    label: str
    text: str
    min_similarity: float = 1.0
    is_shared: bool = False


BASE_PHRASES = (
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("gpl", "General Public License"),
    LicenseTemplate("reserved", "All rights reserved"),
)

# License names, which require an exact word-level match.
NAMES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate("mpl", "Mozilla Public License"),
)

# Opening sentences of the standard notices, fuzzy-matched because they are often slightly reworded.
NOTICES = (
    LicenseTemplate(
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
        0.7,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following"
        " disclaimer.",
        0.7,
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation",
        0.7,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
        0.7,
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
        0.7,
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
        0.7,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software",
        0.7,
    ),
)

_NO_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,'
    " INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR"
    " PURPOSE AND NONINFRINGEMENT."
)
_NO_LIABILITY = (
    "IN NO EVENT SHALL THE {} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN"
    " ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE"
    " SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)

# The remainder of those notices, split into clauses that a document may quote individually.
CLAUSES = (
    LicenseTemplate(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under"
        ' the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY'
        " KIND, either express or implied.",
        0.7,
    ),
    LicenseTemplate(
        "apache-2.0",
        "See the License for the specific language governing permissions and limitations under"
        " the License.",
        0.7,
    ),
    LicenseTemplate(
        "bsd",
        "Redistributions in binary form must reproduce the above copyright notice, this list of"
        " conditions and the following disclaimer in the documentation and/or other materials"
        " provided with the distribution.",
        0.7,
    ),
    LicenseTemplate(
        "bsd",
        "All advertising materials mentioning features or use of this software must display the"
        " following acknowledgement: This product includes software developed by",
        0.7,
    ),
    LicenseTemplate(
        "bsd",
        "Neither the name of the copyright holder nor the names of its contributors may be used"
        " to endorse or promote products derived from this software without specific prior written"
        " permission.",
        0.7,
    ),
    LicenseTemplate(
        "bsd",
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY'
        " EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF"
        " MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.",
        0.7,
    ),
    LicenseTemplate(
        "bsd",
        "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,"
        " INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT"
        " LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS;"
        " OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN"
        " CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY"
        " WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
        0.7,
    ),
    LicenseTemplate(
        "gpl",
        "either version 3 of the License, or (at your option) any later version.",
        0.7,
    ),
    LicenseTemplate(
        "gpl",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY"
        " WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A"
        " PARTICULAR PURPOSE.",
        0.7,
    ),
    LicenseTemplate(
        "gpl",
        "See the GNU General Public License for more details. You should have received a copy of"
        " the GNU General Public License along with this program. If not, see",
        0.7,
    ),
    LicenseTemplate(
        "isc",
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO'
        " THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.",
        0.7,
    ),
    LicenseTemplate(
        "isc",
        "IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR"
        " CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR"
        " PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING"
        " OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
        0.7,
    ),
    LicenseTemplate(
        "mit",
        "and to permit persons to whom the Software is furnished to do so, subject to the"
        " following conditions:",
        0.7,
    ),
    LicenseTemplate(
        "mit",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
        0.7,
    ),
    LicenseTemplate(
        "mpl",
        'This Source Code Form is "Incompatible With Secondary Licenses", as defined by the'
        " Mozilla Public License, v. 2.0.",
        0.7,
    ),
    LicenseTemplate(
        "unlicense",
        "either in source code form or as a compiled binary, for any purpose, commercial or"
        " non-commercial, and by any means.",
        0.7,
    ),
    LicenseTemplate(
        "unlicense",
        "In jurisdictions that recognize copyright laws, the author or authors of this software"
        " dedicate any and all copyright interest in the software to the public domain.",
        0.7,
    ),
    LicenseTemplate(
        "unlicense",
        "We make this dedication for the benefit of the public at large and to the detriment of"
        " our heirs and successors.",
        0.7,
        is_shared=True,
    ),
    # CC0 has a near-identical clause, which must not be misclassified as the Unlicense.
    LicenseTemplate(
        "cc0",
        "Affirmer makes the Waiver for the benefit of each member of the public at large and to the"
        " detriment of Affirmer's heirs and successors",
        0.7,
        is_shared=True,
    ),
    LicenseTemplate(
        "unlicense",
        "We intend this dedication to be an overt act of relinquishment in perpetuity of all"
        " present and future rights to this software under copyright law.",
        0.7,
    ),
    LicenseTemplate("mit", _NO_WARRANTY, 0.7, is_shared=True),
    LicenseTemplate(
        "mit", _NO_LIABILITY.format("AUTHORS OR COPYRIGHT HOLDERS"), 0.7, is_shared=True
    ),
    LicenseTemplate("unlicense", _NO_WARRANTY, 0.7, is_shared=True),
    LicenseTemplate("unlicense", _NO_LIABILITY.format("AUTHORS"), 0.7, is_shared=True),
)

TEMPLATES = BASE_PHRASES + NAMES + NOTICES + CLAUSES

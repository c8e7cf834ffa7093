"""Templates for license detection: full texts, source-file headers and short notices."""

from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources

TEXT, HEADER, NOTICE = "text", "header", "notice"


@dataclass(frozen=True)
class Template:
    """A reference text for a license. A match must include all of the `required` words.

    For an excerpt, coverage is measured against the full text in `whole`. If the template starts
    with an `opening` prefix of two or more words, the remainder is a license name. A match must
    then contain all of its words except `FILLER_WORDS`, with only filler words in between.
    """

    license_id: str
    kind: str
    text: str
    required: str = ""
    whole: str = ""
    opening: str = ""


# In both documents and templates, synonyms map to their group's first word and version words are
# skipped.
SYNONYM_GROUPS = [
    "license licence licenses licences",
    "licensed licenced released distributed available provided published offered",
]
VERSION_WORDS = "version v"

NOTICE_PREFIXES = ["Licensed under", "modify it under", "governed by", "subject to"]
SPDX_TAG_PREFIX = "SPDX-License-Identifier:"
FILLER_WORDS = """a an the terms conditions of license GNU open source software either only any later
and or"""
# Conjunctions chain license names within a notice. A negation before the prefix cancels the notice.
CONJUNCTIONS = "and or"
NEGATION = "not"

# GNU licenses: SPDX identifier -> (version, acronym, variants of the full name).
GNU_LICENSES = {
    "GPL-1.0": ("1", "GPL", ["General"]),
    "GPL-2.0": ("2", "GPL", ["General"]),
    "GPL-3.0": ("3", "GPL", ["General"]),
    "LGPL-2.0": ("2", "LGPL", ["Library General", "Lesser General"]),
    "LGPL-2.1": ("2.1", "LGPL", ["Lesser General", "Library General"]),
    "LGPL-3.0": ("3", "LGPL", ["Lesser General", "Library General"]),
    "AGPL-3.0": ("3", "AGPL", ["Affero General"]),
}
# Creative Commons attribution licenses: condition code -> full name, and the supported versions.
CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]
# Other licenses: SPDX identifier -> names used in notices.
LICENSE_ALIASES = {
    "0BSD": ["the Zero-Clause BSD License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "Artistic-1.0-Perl": ["the Perl Artistic License"],
    "Artistic-2.0": ["the Artistic License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "BSD-4-Clause": ["the BSD 4-Clause License", "the 4-Clause BSD License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    "EPL-1.0": ["the Eclipse Public License 1.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GFDL-1.2": ["the GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MIT-0": ["the MIT No Attribution License"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "Unlicense": ["the Unlicense"],
    "Zlib": ["the zlib License"],
}

# Canonical license texts. Grant clauses are defined separately because they are often quoted alone.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

BSD_2_GRANT = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must
display the following acknowledgement: This product includes software developed by the"""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

MIT = f"{MIT_GRANT} {MIT_DISCLAIMER}"
ISC = f"{ISC_GRANT} {ISC_DISCLAIMER}"
BSD_3_GRANT = f"{BSD_2_GRANT} {BSD_ENDORSEMENT}"
BSD_4_GRANT = f"{BSD_2_GRANT} {BSD_ADVERTISING} {BSD_ENDORSEMENT}"
BSD_2_CLAUSE = f"{BSD_2_GRANT} {BSD_DISCLAIMER}"
BSD_3_CLAUSE = f"{BSD_3_GRANT} {BSD_DISCLAIMER}"

UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone
is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

UNLICENSE = f"""{UNLICENSE_GRANT} In jurisdictions that recognize copyright laws, the author or
authors of this software dedicate any and all copyright interest in the software to the public
domain. We make this dedication for the benefit of the public at large and to the detriment of our
heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity
of all present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED "AS
IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE. For more information, please refer to <https://unlicense.org/>"""

# Source-file headers.
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License"""

GNU_OR_LATER_GRANT = f"{GNU_GRANT}, or (at your option) any later version."

GNU_HEADER = f"""{GNU_OR_LATER_GRANT} This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the GNU {{kind}} Public License for more details."""

# Edits that derive AGPL-3.0 from GPL-3.0: (start marker, exclusive end marker, replacement).
AFFERO_REPLACEMENTS = [
    (
        "GNU GENERAL",
        "Copyright",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    ),
    (
        "The GNU General",
        "The licenses for most",
        """The GNU Affero General Public License is a free, copyleft license for software and other
        kinds of works, specifically designed to ensure cooperation with the community in the case
        of network server software.""",
    ),
    ("We, the Free Software", "When we speak", ""),
    (
        "To protect your rights",
        "The precise terms",
        """Developers that use our General Public Licenses protect your rights with two steps: (1)
        assert copyright on the software, and (2) offer you this License which gives you legal
        permission to copy, distribute and/or modify the software. A secondary benefit of defending
        all users' freedom is that improvements made in alternate versions of the program, if they
        receive widespread use, become available for other developers to incorporate. Many
        developers of free software are heartened and encouraged by the resulting cooperation.
        However, in the case of software used on network servers, this result may fail to come
        about. The GNU General Public License permits making a modified version and letting the
        public access it on a server without ever releasing its source code to the public. The GNU
        Affero General Public License is designed specifically to ensure that, in such cases, the
        modified source code becomes available to the community. It requires the operator of a
        network server to provide the source code of the modified version running there to the users
        of that server. Therefore, public use of a modified version, on a publicly accessible
        server, gives the public access to the source code of the modified version. An older
        license, called the Affero General Public License and published by Affero, was designed to
        accomplish similar goals. This is a different license, not a version of the Affero GPL, but
        Affero has released a new version of the Affero GPL which permits relicensing under this
        license.""",
    ),
    (
        "13. Use with",
        "Notwithstanding",
        """13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding
        any other provision of this License, if you modify the Program, your modified version must
        prominently offer all users interacting with it remotely through a computer network (if your
        version supports such interaction) an opportunity to receive the Corresponding Source of
        your version by providing access to the Corresponding Source from a network server at no
        charge, through some standard or customary means of facilitating copying of software. This
        Corresponding Source shall include the Corresponding Source for any work covered by version
        3 of the GNU General Public License that is incorporated pursuant to the following
        paragraph.""",
    ),
]

# Short licenses: SPDX identifier -> (full text, grant clauses, words required for a match).
SHORT_TEXTS = {
    "BSD-2-Clause": (BSD_2_CLAUSE, BSD_2_GRANT, "reproduce"),
    "BSD-3-Clause": (BSD_3_CLAUSE, BSD_3_GRANT, "endorse"),
    "BSD-4-Clause": (
        f"{BSD_4_GRANT} {BSD_DISCLAIMER}",
        BSD_4_GRANT,
        "advertising mentioning",
    ),
    "ISC": (ISC, ISC_GRANT, "with fee appear"),
    "MIT": (MIT, MIT_GRANT, "deal"),
    "Unlicense": (UNLICENSE, UNLICENSE_GRANT, "unencumbered"),
}
# 0BSD and MIT-0 are ISC and MIT without the attribution condition.
UNCONDITIONAL_TEXTS = {
    "0BSD": f"{ISC_GRANT.partition(', provided')[0]}. {ISC_DISCLAIMER}",
    "MIT-0": f"{MIT_GRANT.partition(', subject')[0]}. {MIT_DISCLAIMER}",
}


def load_license_texts() -> dict[str, str]:
    """Load the texts in `license_texts`, keyed by identifier, and derive AGPL-3.0 from GPL-3.0."""
    files = sorted(
        resources.files(__package__).joinpath("license_texts").iterdir(), key=str
    )
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in files}
    affero = texts["GPL-3.0"]
    for start_marker, end_marker, replacement in AFFERO_REPLACEMENTS:
        start = affero.index(start_marker)
        affero = (
            f"{affero[:start]}{replacement} {affero[affero.index(end_marker, start) :]}"
        )
    return texts | {"AGPL-3.0": affero}


def _build_text_templates() -> Iterator[Template]:
    for license_id, (full_text, grant, required) in SHORT_TEXTS.items():
        yield from (
            Template(license_id, TEXT, text, required, full_text)
            for text in (full_text, grant)
        )
    for license_id, text in UNCONDITIONAL_TEXTS.items():
        yield Template(license_id, TEXT, text, "granted")
    for license_id, text in load_license_texts().items():
        yield Template(license_id, TEXT, text)


def _build_header_templates() -> Iterator[Template]:
    yield Template("Apache-2.0", HEADER, APACHE_HEADER, "Apache 2.0")
    yield Template("MPL-2.0", HEADER, MPL_HEADER, "Mozilla 2.0")
    for license_id, (version, _, variants) in GNU_LICENSES.items():
        for variant in variants:
            formats = (GNU_HEADER, GNU_OR_LATER_GRANT, GNU_GRANT)
            texts = [fmt.format(kind=variant, version=version) for fmt in formats]
            for text in texts:
                yield Template(
                    license_id, HEADER, text, f"{variant} {version}", whole=texts[0]
                )


def _names() -> dict[str, list[str]]:
    names = dict(LICENSE_ALIASES)
    for license_id, (version, acronym, variants) in GNU_LICENSES.items():
        full_names = (
            f"the GNU {variant} Public License, version {version}"
            for variant in variants
        )
        names[license_id] = [*full_names, f"the {acronym}v{version}"]
    for code, full_name in CC_CONDITIONS.items():
        for version in CC_VERSIONS:
            formats = ("a Creative Commons {1} {2}", "Creative Commons {0} {2}")
            names[f"CC-{code}-{version}"] = [
                fmt.format(code, full_name, version) for fmt in formats
            ]
    return names


def _notices() -> Iterator[Template]:
    yield Template("LicenseRef-All-Rights-Reserved", NOTICE, "All rights reserved")
    for license_id, names in _names().items():
        yield Template(
            license_id,
            NOTICE,
            f"{SPDX_TAG_PREFIX} {license_id}",
            opening=SPDX_TAG_PREFIX,
        )
        for name in [*names, license_id]:
            for prefix in NOTICE_PREFIXES:
                yield Template(license_id, NOTICE, f"{prefix} {name}", opening=prefix)


TEMPLATES = (*_build_text_templates(), *_build_header_templates(), *_notices())

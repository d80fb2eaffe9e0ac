"""Text templates for license detection, labelled with their SPDX identifier where one exists."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text to match. ``marks`` are phrases a match must all contain, such as the license name and version."""

    license: str
    text: str
    marks: tuple[str, ...] = ()


# SPDX identifier -> (qualifier before "Public License", version, release date).
GNU_LICENSES = {
    "GPL-1.0": ("General", "1", "February 1989"),
    "GPL-2.0": ("General", "2", "June 1991"),
    "GPL-3.0": ("General", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General", "3", "19 November 2007"),
}
GFDL_DATES = {"1.1": "March 2000", "1.2": "November 2002", "1.3": "3 November 2008"}
# Each Creative Commons license combines one of these condition sets with one of these versions.
CC_CONDITIONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-{no_derivatives}",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-{no_derivatives}",
}
CC_VERSIONS = {
    "3.0": ("Unported", "NoDerivs"),
    "4.0": ("International", "NoDerivatives"),
}
CC_FULL_NAMES = {
    f"CC-{code}-{version}": (
        f"Creative Commons {conditions.format(no_derivatives=spelling)} {version}",
        jurisdiction,
    )
    for code, conditions in CC_CONDITIONS.items()
    for version, (jurisdiction, spelling) in CC_VERSIONS.items()
}

# One-sentence notices combine a prefix with a license's common name.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
LICENSE_NAMES = {
    "MIT": "the MIT License",
    "ISC": "the ISC License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "CC0-1.0": "CC0 1.0",
    **{
        f"Artistic-{version}": f"the Artistic License {version}"
        for version in ("1.0", "2.0")
    },
    **{
        f"MPL-{version}": f"the Mozilla Public License, Version {version}"
        for version in ("1.1", "2.0")
    },
    **{
        spdx_id: f"the GNU {kind} Public License, version {version}"
        for spdx_id, (kind, version, _) in GNU_LICENSES.items()
    },
    **{
        f"GFDL-{version}": f"the GNU Free Documentation License, Version {version}"
        for version in GFDL_DATES
    },
    **{
        f"CC-{code}-{version}": f"CC {code} {version}"
        for code in CC_CONDITIONS
        for version in CC_VERSIONS
    },
}

# Published license texts and standard file headers, without their copyright lines.
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
BSD_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details.

You should have received a copy of the GNU {kind} Public License along with this program.
"""
MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
OLD_MPL_HEADER = """
The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this
file except in compliance with the License.
"""
GFDL_HEADER = """
Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation
License, Version {version} or any later version published by the Free Software Foundation
"""
ARTISTIC_PREAMBLE = """
The intent of this document is to state the conditions under which a Package may be copied, such that the Copyright
Holder maintains some semblance of artistic control over the development of the package
"""


def _notice_templates() -> Iterator[LicenseTemplate]:
    yield LicenseTemplate("All-Rights-Reserved", "All rights reserved.")
    for spdx_id, name in LICENSE_NAMES.items():
        yield from (
            LicenseTemplate(spdx_id, f"{prefix} {name}.", (name.removeprefix("the "),))
            for prefix in NOTICE_PREFIXES
        )
        yield LicenseTemplate(
            spdx_id, f"SPDX-License-Identifier: {spdx_id}", (f"Identifier: {spdx_id}",)
        )
    for spdx_id, (name, jurisdiction) in CC_FULL_NAMES.items():
        yield LicenseTemplate(
            spdx_id,
            f"This work is licensed under a {name} {jurisdiction} License.",
            (name,),
        )
        yield LicenseTemplate(spdx_id, f"{name} {jurisdiction} License", (name,))


def _title_templates() -> Iterator[LicenseTemplate]:
    """Return title templates for long licenses, which are detected by their title or their recommended file header."""
    titles = {
        "Apache-2.0": "Apache License Version 2.0, January 2004",
        "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
        **{
            spdx_id: f"GNU {kind} Public License Version {version}, {date}"
            for spdx_id, (kind, version, date) in GNU_LICENSES.items()
        },
        **{
            f"GFDL-{version}": f"GNU Free Documentation License Version {version}, {date}"
            for version, date in GFDL_DATES.items()
        },
    }
    return (
        LicenseTemplate(spdx_id, title, (title.split(",")[0],))
        for spdx_id, title in titles.items()
    )


def _text_and_header_templates() -> Iterator[LicenseTemplate]:
    yield LicenseTemplate("MIT", MIT_TEXT)
    yield LicenseTemplate("ISC", ISC_TEXT)
    yield LicenseTemplate("Artistic-1.0", ARTISTIC_PREAMBLE)
    yield LicenseTemplate("BSD-2-Clause", BSD_TEXT.format(third_clause=""))
    yield LicenseTemplate(
        "BSD-3-Clause", BSD_TEXT.format(third_clause=BSD_THIRD_CLAUSE)
    )
    yield LicenseTemplate(
        "Apache-2.0", APACHE_HEADER, ("Apache License", "Version 2.0")
    )
    yield LicenseTemplate("MPL-1.1", OLD_MPL_HEADER, ("Mozilla Public", "Version 1.1"))
    yield LicenseTemplate("MPL-2.0", MPL_HEADER, ("Mozilla Public", "v. 2.0"))
    for spdx_id, (kind, version, _) in GNU_LICENSES.items():
        yield LicenseTemplate(
            spdx_id,
            GNU_HEADER.format(kind=kind, version=version),
            (f"GNU {kind}", f"version {version}"),
        )
    for version in GFDL_DATES:
        yield LicenseTemplate(
            f"GFDL-{version}",
            GFDL_HEADER.format(version=version),
            (f"Version {version}",),
        )


TEMPLATES = (*_notice_templates(), *_title_templates(), *_text_and_header_templates())

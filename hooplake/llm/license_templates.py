"""Templates used by the license scanner, labelled by SPDX identifier.

Long templates are the published license texts and standard file headers, without their copyright
lines. Short templates are common one-line notices.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple


class Template(NamedTuple):
    license: str
    form: str
    text: str


_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.{_MIT_DISCLAIMER}"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
Redistributions of source code must retain the above copyright notice, this list of conditions and
the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_3 = f"""{_BSD_2}
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)

_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}


def _build_notices(license: str, *texts: str) -> list[Template]:
    return [Template(license, "notice", text) for text in texts]


def _build_templates() -> Iterator[Template]:
    yield Template("MIT", "text", _MIT)
    yield from _build_notices("MIT", "the MIT License", "MIT License")
    yield Template("MIT-0", "notice", "MIT No Attribution License")
    yield Template("ISC", "text", _ISC)
    yield from _build_notices("ISC", "the ISC License", "ISC License")
    yield Template("BSD-2-Clause", "text", _BSD_2)
    yield Template("BSD-2-Clause", "notice", "BSD 2-Clause License")
    yield Template("BSD-3-Clause", "text", _BSD_3)
    yield Template("BSD-3-Clause", "notice", "BSD 3-Clause License")
    yield Template("Apache-2.0", "text", _APACHE)
    yield from _build_notices(
        "Apache-2.0",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    )
    yield Template("MPL-2.0", "text", _MPL)
    yield from _build_notices(
        "MPL-2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"
    )
    for acronym, name, versions in _GNU_LICENSES:
        for version in versions:
            header = _GNU.format(name=name, version=version)
            yield Template(f"{acronym}-{version}-or-later", "text", header)
            for prefix in (f"{name}, version ", f"{acronym} version ", f"{acronym}v"):
                notice = prefix + version
                yield Template(f"{acronym}-{version}", "notice", notice)
                yield Template(
                    f"{acronym}-{version}-or-later", "notice", f"{notice} or later"
                )
    for terms in _CC_LICENSES:
        name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        for version in ("2.0", "2.5", "3.0", "4.0"):
            yield Template(f"CC-{terms}-{version}", "notice", f"CC {terms} {version}")
            yield Template(
                f"CC-{terms}-{version}", "notice", f"Creative Commons {name} {version}"
            )
    yield from _build_notices("CC0-1.0", "CC0 1.0 Universal", "CC0 1.0")
    yield Template(
        "Unlicense",
        "notice",
        "free and unencumbered software released into the public domain",
    )


_LICENSE_TEMPLATES = tuple(_build_templates())

TEMPLATES = (
    *_LICENSE_TEMPLATES,
    *(
        Template(name, "tag", f"SPDX-License-Identifier: {name}")
        for name in dict.fromkeys(template.license for template in _LICENSE_TEMPLATES)
    ),
    Template("LicenseRef-All-Rights-Reserved", "notice", "All rights reserved"),
)

"""Text templates for detecting common licences, keyed by SPDX identifier."""

PROPRIETARY = "LicenseRef-Proprietary"

# Names used for each licence in one-line notices and titles.
_LICENSE_NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 license"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "ISC": ["the ISC License"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "Unlicense": ["the Unlicense"],
}
_NOTICES = [
    "{}",
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
]
# Standard header that refers to a licence file, and the licences it is commonly used with.
_LICENSE_FILE_NOTICE = """This source code is licensed under {} found in the LICENSE file in the root directory
of this source tree."""
_FILE_NOTICE_LICENSES = ["Apache-2.0", "BSD-3-Clause", "MIT"]

# Keywords that identify a licence or licence variant, including some with no template here.
LICENSE_KEYWORDS = """
    affero agpl agplv3 apache artistic bsd busl cc cc0 cddl eclipse epl eupl gfdl gpl gplv2 gplv3
    isc lesser lgpl lgplv3 mit mozilla mpl nc nd noderivatives noderivs noncommercial sa sharealike
    sspl unlicense zlib""".split()

# Licence texts and standard headers. The first paragraph of each is the licence grant.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms
of the GNU {kind} Public License as published by the Free Software Foundation, either version
{version} of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}
Public License for more details."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

LICENSE_TEXTS = {
    "AGPL-3.0": _GNU.format(kind="Affero General", version="3"),
    "Apache-2.0": _APACHE,
    "BSD-2-Clause": _BSD.format(third=""),
    "BSD-3-Clause": _BSD.format(third=_NO_ENDORSEMENT),
    "GPL-2.0": _GNU.format(kind="General", version="2"),
    "GPL-3.0": _GNU.format(kind="General", version="3"),
    "ISC": _ISC,
    "LGPL-2.1": _GNU.format(kind="Lesser General", version="2.1"),
    "LGPL-3.0": _GNU.format(kind="Lesser General", version="3"),
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA,
    "Unlicense": _UNLICENSE,
}


def standard_templates() -> list[tuple[str, str]]:
    """Return the built-in templates as sorted (SPDX identifier, text) pairs."""
    templates = {(PROPRIETARY, "All rights reserved.")}
    for spdx_id, text in LICENSE_TEXTS.items():
        templates |= {(spdx_id, text), (spdx_id, text.split("\n\n")[0])}
    templates |= {
        (spdx_id, _LICENSE_FILE_NOTICE.format(_LICENSE_NAMES[spdx_id][-1]))
        for spdx_id in _FILE_NOTICE_LICENSES
    }
    for spdx_id, titles in _LICENSE_NAMES.items():
        templates.add((spdx_id, f"License: {spdx_id}"))
        # Current SPDX identifiers for GNU licences have a suffix stating whether later versions apply.
        suffixes = ["", "-only", "-or-later"] if "GPL" in spdx_id else [""]
        templates |= {
            (spdx_id, f"SPDX-License-Identifier: {spdx_id}{suffix}")
            for suffix in suffixes
        }
        templates |= {
            (spdx_id, notice.format(title)) for title in titles for notice in _NOTICES
        }
    return sorted(templates)

"""Public texts and standard notices of common licences, by SPDX identifier."""

from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.

You should have received a copy of the {name} along with this program. If not, see
<https://www.gnu.org/licenses/>.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GPL, _AGPL, _LGPL = (
    f"GNU {variant}General Public License" for variant in ("", "Affero ", "Lesser ")
)

# Full licence texts, each with the name used in its title and notices.
_LICENSES = {
    "MIT": ("MIT", MIT),
    "ISC": ("ISC", _ISC.format(condition=_ISC_CONDITION)),
    "0BSD": ("BSD Zero Clause", _ISC.format(condition="")),
    "BSD-2-Clause": ("BSD 2-Clause", _BSD.format(third_clause="")),
    "BSD-3-Clause": ("BSD 3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    "Zlib": ("zlib", _ZLIB),
}

# Output of ``licenses.compute_license_digests`` for the long licences in Debian's
# ``common-licenses``. Regenerate these whenever the canonical form changes.
LONG_LICENSE_DIGESTS = {
    "Apache-2.0": [
        "465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8",
        "108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a",
        "0828cb31b87462656bc37a62b079fb7d5dd4b21049f02202c528bc5ac5c882b6",
    ],
    "Artistic-1.0-Perl": [
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c"
    ],
    "CC0-1.0": ["982e930b05041091f8768f9064644a6f44c73c335d341fef43dacb909b81004a"],
    "GFDL-1.2": ["a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"],
    "GFDL-1.3": ["45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"],
    "GPL-1.0": [
        "415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8",
        "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b",
        "04f488441b2c0a35f6545e2574f88e423ab9275e759fbfebe002fa4f0a55cf49",
    ],
    "GPL-2.0": [
        "8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
        "fb96b86006f6d79efd8f38a911265e2de1ea25b1493cb02fdd9439f51f3c58ce",
    ],
    "GPL-3.0": [
        "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e",
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
        "f180150656555c7298c0b4d6353e372231e2ef93255a9ee8c45bc0b42e64d93a",
    ],
    "LGPL-2.0": [
        "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
        "feb3c60773e0226adb30cc608bf465e4ac145a5a100bccf45efde6aedd90ea48",
    ],
    "LGPL-2.1": [
        "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
        "0ec5ba3eab68c067edf446da812751954f31ff047b880d2916dc422818f47123",
    ],
    "LGPL-3.0": ["a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"],
    "MPL-1.1": ["4f5b1f698b043ceeef2571345293dbfb84bd53d5d3ce0401781310653bc7d08c"],
    "MPL-2.0": ["86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723"],
}

# Standard file headers for the long licences.
_HEADERS = {
    "Apache-2.0": _APACHE_HEADER,
    "GPL-2.0-or-later": _GNU_HEADER.format(name=_GPL, version=2),
    "GPL-3.0-or-later": _GNU_HEADER.format(name=_GPL, version=3),
    "AGPL-3.0-or-later": _GNU_HEADER.format(name=_AGPL, version=3),
    "LGPL-3.0-or-later": _GNU_HEADER.format(name=_LGPL, version=3),
    "MPL-2.0": _MOZILLA_HEADER,
}

# The full name and versions of each licence family.
_FAMILIES = {
    "Apache": ("Apache License", ["2.0"]),
    "GPL": (_GPL, ["2.0", "3.0"]),
    "AGPL": (_AGPL, ["3.0"]),
    "LGPL": (_LGPL, ["2.1", "3.0"]),
    "MPL": ("Mozilla Public License", ["2.0"]),
    "CC0": ("Creative Commons Zero", ["1.0"]),
    "CC-BY": ("Creative Commons Attribution", ["3.0", "4.0"]),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ["4.0"]),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ["3.0", "4.0"]),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["4.0"],
    ),
}

_NOTICE_SUBJECTS = ["", "This work is ", "This software is ", "This project is "]
_NOTICE_VERBS = ["licensed", "released", "distributed"]


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield the identifier and text of each licence, file header and one-sentence notice."""
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for identifier, (name, text) in _LICENSES.items():
        for title in (
            "",
            f"{name} License",
            f"The {name} License",
            f"The {name} License ({name})",
        ):
            for rights_notice in ("", "All rights reserved."):
                yield identifier, f"{title}\n{rights_notice}\n{text}"
    for identifier, text in _HEADERS.items():
        yield identifier, text
        yield identifier, text.partition("\n\n")[0]
        yield identifier, f"SPDX-License-Identifier: {identifier}"
    for identifier, names in _names():
        yield identifier, f"SPDX-License-Identifier: {identifier}"
        for prefix in (
            f"{subject}{verb} under"
            for subject in _NOTICE_SUBJECTS
            for verb in _NOTICE_VERBS
        ):
            for name in names:
                for suffix in (name, f"the {name}", f"the {name} License"):
                    yield identifier, f"{prefix} {suffix}."


def _names() -> Iterator[tuple[str, list[str]]]:
    for identifier, (name, _) in _LICENSES.items():
        yield identifier, [name]
    for family, (name, versions) in _FAMILIES.items():
        for version in versions:
            version_variants = sorted({version, version.removesuffix(".0")})
            long_names = [f"{name}, version {variant}" for variant in version_variants]
            yield f"{family}-{version}", [
                f"{family} {version}",
                f"{name} {version}",
                *long_names,
            ]

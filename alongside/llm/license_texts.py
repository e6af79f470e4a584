"""The built-in catalogue: full texts of short licences, standard file headers, and generated one-line notices.

Licences are keyed by SPDX identifier. Long licences are stored only as digests.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
PUBLIC_DOMAIN = "LicenseRef-Public-Domain"

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_TEMPLATE = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

# Maps each licence ID to its optional titles and its full text.
FULL_TEXTS = {
    "MIT": (["MIT License", "The MIT License", "The MIT License (MIT)"], MIT),
    "ISC": (
        ["ISC License", "The ISC License"],
        _ISC_TEMPLATE.format(condition=_ISC_CONDITION),
    ),
    "0BSD": (
        ["BSD Zero Clause License", "Zero-Clause BSD"],
        _ISC_TEMPLATE.format(condition=""),
    ),
    "BSD-2-Clause": (["BSD 2-Clause License"], _BSD_TEMPLATE.format(clause="")),
    "BSD-3-Clause": (
        ["BSD 3-Clause License"],
        _BSD_TEMPLATE.format(clause=_BSD_THIRD_CLAUSE),
    ),
}

FIXED_NOTICES = [
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    (PUBLIC_DOMAIN, "This work is in the public domain."),
    (PUBLIC_DOMAIN, "Released into the public domain."),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("MIT", MIT.partition("\n\n")[0]),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
]

# `licenses.canonical_digest` of each long licence as published: in full and, where applicable, without the appendix
# after "END OF TERMS AND CONDITIONS". These must be recomputed if the canonical form changes.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": [
        "23f8b9cba761020d08649643448fa05a",
        "7405b613b50ad2031b5ad8a03d887757",
    ],
    "Artistic-1.0-Perl": ["afda206174586562474e746ed986f338"],
    "CC0-1.0": ["9400373d05d05ee3049c9259601ff6be"],
    "GFDL-1.2-only": ["1ee0b36a247d337ca033d591a2363072"],
    "GFDL-1.3-only": ["7c5f38106a553f53303f8a43077b3108"],
    "GPL-1.0-only": [
        "260c42ee51024c01b4add11722b7e766",
        "f746e3858a53e035cc293c91f0631b2b",
    ],
    "GPL-2.0-only": [
        "bf550f5af05052847ad5be0f11a00109",
        "54ca7512b4bcd3978ba7b9cfdf3a4ac4",
    ],
    "GPL-3.0-only": [
        "ef6650776baf97761da95d909c3648c7",
        "bfe30f43c5aff96a62e6c1182847e908",
    ],
    "LGPL-2.0-only": [
        "0e5163349e6df111c6bdc6721161eca1",
        "69e26b536a3f24bbae9f2650bfdde224",
    ],
    "LGPL-2.1-only": [
        "933bb6bdfaeedaeb3274c71f2f4e744b",
        "a501a2f1f7f6c506434a94994092edd0",
    ],
    "LGPL-3.0-only": ["affd2e5d50a71d8bf2c4a2104c8d28e1"],
    "MPL-1.1": ["6252f4e8631f03e5535dce3660910b4c"],
    "MPL-2.0": ["06d755e9f9174a9bcedd9146c3c462d5"],
}

_GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version."
)
# The GNU licences, with their full names and versions.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_KINDS = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]

# One-line notices are generated from the Cartesian product of these lists and the licence names.
_NOTICE_SUBJECTS = [
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
]
_NOTICE_VERBS = [
    "licensed under",
    "released under",
    "distributed under",
    "available under",
]
_NOTICE_ARTICLES = ["", "the", "the terms of the"]
_NOTICE_SUFFIXES = ["", "License"]


def built_in_texts() -> Iterator[tuple[str, str]]:
    """Yield (license_id, text) for every built-in text variant."""
    yield from FIXED_NOTICES
    for license_id, (titles, text) in FULL_TEXTS.items():
        for title, rights_notice in itertools.product(
            ["", *titles], ["", "All rights reserved."]
        ):
            yield license_id, f"{title}\n{rights_notice}\n{text}"
    for family, (name, versions) in _GNU_LICENSES.items():
        for work, version in itertools.product(["program", "library"], versions):
            header = _GNU_HEADER.format(
                work=work, name=name, version=version.removesuffix(".0")
            )
            yield f"{family}-{version}-or-later", header
    for license_id, aliases in _license_aliases():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for parts in itertools.product(
            _NOTICE_SUBJECTS,
            _NOTICE_VERBS,
            _NOTICE_ARTICLES,
            [license_id, *aliases],
            _NOTICE_SUFFIXES,
        ):
            yield license_id, " ".join(parts)


def _license_aliases() -> Iterator[tuple[str, list[str]]]:
    """Yield each licence ID with the aliases used for it in notices."""
    yield from (
        (license_id, titles[:1]) for license_id, (titles, _) in FULL_TEXTS.items()
    )
    yield "Unlicense", []
    yield "CC0-1.0", ["CC0", "CC0 1.0 Universal"]
    yield "Apache-2.0", ["Apache License 2.0", "Apache License, Version 2.0"]
    yield "MPL-2.0", [
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ]
    for family, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            aliases = [
                f"{family}-{version}",
                f"{family}v{short_version}",
                f"{name} v{version}",
                f"{name}, version {short_version}",
            ]
            yield f"{family}-{version}-only", aliases
            yield f"{family}-{version}-or-later", [
                f"{alias} or later" for alias in aliases
            ]
    for kind, (version, scope) in itertools.product(
        _CC_KINDS, [("3.0", "Unported"), ("4.0", "International")]
    ):
        name = f"Creative Commons {'-'.join(_CC_TERMS[term] for term in kind.split('-'))} {version}"
        yield f"CC-{kind}-{version}", [name, f"{name} {scope}", f"a {name} {scope}"]

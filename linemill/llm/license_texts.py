"""Default licence catalogue: the full text of short licences and the standard notices of long ones.

Ids follow the SPDX licence list. Texts use each licence's original wording; short notices are generated by combining
common sentence templates with common licence names.
"""

from itertools import product

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# Maps each licence id to its category and the aliases used in notices.
LICENSE_NAMES = {
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0 Universal"]),
    "Unlicense": ("public_domain", []),
    "MIT": ("permissive", []),
    "ISC": ("permissive", []),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD", "Simplified BSD"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD", "New BSD"]),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0"]),
    "CC-BY-4.0": ("permissive", ["Creative Commons Attribution 4.0 International"]),
    "MPL-2.0": ("copyleft", ["Mozilla Public License, Version 2.0"]),
    "LGPL-2.1": (
        "copyleft",
        ["LGPLv2.1", "GNU Lesser General Public License, version 2.1"],
    ),
    "LGPL-3.0": (
        "copyleft",
        ["LGPLv3", "GNU Lesser General Public License, version 3"],
    ),
    "GPL-2.0": (
        "copyleft",
        ["GPLv2", "GNU GPL v2", "GNU General Public License, version 2"],
    ),
    "GPL-3.0": (
        "copyleft",
        ["GPLv3", "GNU GPL v3", "GNU General Public License, version 3"],
    ),
    "AGPL-3.0": (
        "copyleft",
        ["AGPLv3", "GNU Affero General Public License, version 3"],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["Creative Commons Attribution-ShareAlike 4.0 International"],
    ),
    "CC-BY-ND-4.0": (
        "no_derivatives",
        ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        ["Creative Commons Attribution-NonCommercial 4.0 International"],
    ),
    "CC-BY-NC-SA-4.0": (
        "non_commercial",
        ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"],
    ),
    "LicenseRef-All-Rights-Reserved": ("proprietary", []),
}
# Notice templates are the Cartesian product of these parts; the placeholder takes a licence id or alias.
NOTICE_PARTS = (
    ("", "This work is", "This project is", "This software is", "This file is"),
    ("licensed under", "released under", "distributed under", "available under"),
    (
        "{}",
        "the {}",
        "the {} License",
        "a {} License",
        "the terms of the {}",
        "the terms of the {} License",
    ),
)

MIT = """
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
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
   disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
   disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
APACHE_GRANT = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
"""
MOZILLA_GRANT = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
GNU_GRANT = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.
"""

FULL_TEXTS = {
    "MIT": MIT,
    "ISC": ISC,
    "BSD-2-Clause": BSD_CONDITIONS + BSD_DISCLAIMER,
    "BSD-3-Clause": BSD_CONDITIONS + BSD_THIRD_CLAUSE + BSD_DISCLAIMER,
}
TITLE_TEMPLATES = ("", "{} License", "The {} License", "The {0} License ({0})")
OTHER_NOTICES = (
    ("Apache-2.0", APACHE_GRANT),
    ("MPL-2.0", MOZILLA_GRANT),
    ("GPL-2.0", GNU_GRANT.format(work="program", name="General", version=2)),
    ("GPL-3.0", GNU_GRANT.format(work="program", name="General", version=3)),
    ("AGPL-3.0", GNU_GRANT.format(work="program", name="Affero General", version=3)),
    ("LGPL-2.1", GNU_GRANT.format(work="library", name="Lesser General", version=2.1)),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)


def default_license_texts() -> list[tuple[str, str, str]]:
    """Return ``(license, category, text)`` for every text variant in the default catalogue."""
    texts, notice_templates = list(OTHER_NOTICES), [
        " ".join(parts) for parts in product(*NOTICE_PARTS)
    ]
    texts += [
        (license_id, title.format(license_id) + text)
        for license_id, text in FULL_TEXTS.items()
        for title in TITLE_TEMPLATES
    ]
    for license_id, (_, aliases) in LICENSE_NAMES.items():
        texts.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        texts += [
            (license_id, template.format(alias))
            for alias in (license_id, *aliases)
            for template in notice_templates
        ]
    return [
        (license_id, LICENSE_NAMES[license_id][0], text) for license_id, text in texts
    ]

"""Text templates for common licenses and the notices that refer to them."""

from importlib import resources
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license. Licenses in the same family have similar wording."""

    license: str
    family: str
    text: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_BSD_2 = f"{_BSD_TERMS} {_BSD_DISCLAIMER}"

_BSD_3 = f"""{_BSD_TERMS} 3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission. {_BSD_DISCLAIMER}"""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""

_UNLICENSE_NOTICE = (
    "This is free and unencumbered software released into the public domain."
)

_UNLICENSE = f"""{_UNLICENSE_NOTICE}
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
For more information, please refer to"""

_GNU_HEADER = """free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

_LONG_LICENSES = (
    ("Apache-2.0", "Apache"),
    ("GPL-2.0", "GNU"),
    ("GPL-3.0", "GNU"),
    ("LGPL-2.1", "GNU"),
    ("LGPL-3.0", "GNU"),
    ("MPL-2.0", "MPL"),
    ("CC0-1.0", "CC0"),
)


def _load_license_terms(spdx_id: str) -> str:
    """Load a bundled license text without the appendix after its terms, which copies often omit."""
    text = (
        resources.files(__package__) / "license_texts" / f"{spdx_id}.txt"
    ).read_text("utf-8")
    return text.partition("END OF TERMS AND CONDITIONS")[0]


# Licenses are named by their SPDX identifiers where available.
TEMPLATES = (
    LicenseTemplate("MIT", "MIT", _MIT),
    LicenseTemplate("MIT", "MIT", "under the MIT License"),
    LicenseTemplate("ISC", "ISC", _ISC),
    LicenseTemplate("Apache-2.0", "Apache", _APACHE),
    LicenseTemplate("Apache-2.0", "Apache", "Apache License, Version 2.0"),
    LicenseTemplate("BSD-2-Clause", "BSD", _BSD_2),
    LicenseTemplate("BSD-2-Clause", "BSD", "BSD 2-Clause License"),
    LicenseTemplate("BSD-3-Clause", "BSD", _BSD_3),
    LicenseTemplate("BSD-3-Clause", "BSD", "BSD 3-Clause License"),
    LicenseTemplate("MPL-2.0", "MPL", _MPL),
    LicenseTemplate("MPL-2.0", "MPL", "Mozilla Public License Version 2.0"),
    LicenseTemplate("Unlicense", "Unlicense", _UNLICENSE),
    LicenseTemplate("Unlicense", "Unlicense", _UNLICENSE_NOTICE),
    LicenseTemplate("CC0-1.0", "CC0", "CC0 1.0 Universal"),
    LicenseTemplate("All-Rights-Reserved", "Proprietary", "All rights reserved"),
    *(
        LicenseTemplate(spdx_id, "GNU", text.format(name=name, version=version))
        for spdx_id, name, version in _GNU_LICENSES
        for text in (_GNU_HEADER, "{name}, version {version}")
    ),
    *(
        LicenseTemplate(f"CC-{short_name}-4.0", "CC", text)
        for short_name, full_name in _CREATIVE_COMMONS
        for text in (f"CC {short_name} 4.0", f"Creative Commons {full_name} 4.0")
    ),
    *(
        LicenseTemplate(spdx_id, family, _load_license_terms(spdx_id))
        for spdx_id, family in _LONG_LICENSES
    ),
)

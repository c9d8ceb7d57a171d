"""Notice templates for detecting common public licenses, labelled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
TERMS = ("public_domain", "permissive", "copyleft", "non_commercial", "reserved")


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. A license may have several templates."""

    license: str
    terms: str
    text: str


_GNU_NOTICES = (
    "Licensed under the GNU {name} Public License, version {version}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "Public License as published by the Free Software Foundation, either version {version} of the License, or "
    "(at your option) any later version.",
)
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
_CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-ND", "Attribution-NoDerivatives", "reserved"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "reserved"),
)
_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission."
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

TEMPLATES = (
    LicenseTemplate("MIT", "permissive", "under the MIT License"),
    LicenseTemplate(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ),
    LicenseTemplate(
        "Apache-2.0", "permissive", "under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_TWO_CLAUSES),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"
    ),
    LicenseTemplate(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    *(
        LicenseTemplate(spdx_id, "copyleft", notice.format(name=name, version=version))
        for spdx_id, name, version in _GNU_LICENSES
        for notice in _GNU_NOTICES
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", terms, notice)
        for code, name, terms in _CREATIVE_COMMONS_LICENSES
        for version in ("3.0", "4.0")
        for notice in (f"CC {code} {version}", f"Creative Commons {name} {version}")
    ),
    LicenseTemplate("CC0-1.0", "public_domain", "CC0 1.0"),
    LicenseTemplate(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(ALL_RIGHTS_RESERVED, "reserved", "All rights reserved."),
)

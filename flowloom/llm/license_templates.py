"""Default licence notice templates, used unless the caller provides others."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice ``text`` with the SPDX identifier of its ``license`` and the category of its usage ``terms``."""

    license: str
    terms: str
    text: str


# Licences grouped by usage terms, each with its common short notices and the opening of its published text.
_NOTICES = {
    "permissive": {
        "Apache-2.0": (
            "Apache License, Version 2.0",
            "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
            "compliance with the License. You may obtain a copy of the License at",
        ),
        "BSD-2-Clause": (
            "BSD 2-Clause License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met: Redistributions of source code must retain the above "
            "copyright notice, this list of conditions and the following disclaimer.",
        ),
        "BSD-3-Clause": (
            "BSD 3-Clause License",
            "nor the names of its contributors may be used to endorse or promote products derived from this "
            "software without specific prior written permission.",
        ),
        "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
        "ISC": (
            "under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies.",
        ),
        "MIT": (
            "the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction",
        ),
    },
    "public domain": {
        "CC0-1.0": ("CC0 1.0",),
        "Unlicense": (
            "This is free and unencumbered software released into the public domain.",
        ),
    },
    "copyleft": {
        "AGPL-3.0": (
            "GNU Affero General Public License, version 3",
            "GNU Affero General Public License as published by the Free Software Foundation, either version 3",
        ),
        "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
        "GPL-2.0": (
            "GNU General Public License, version 2",
            "GNU General Public License as published by the Free Software Foundation; either version 2",
        ),
        "GPL-3.0": (
            "GNU General Public License, version 3",
            "GNU General Public License as published by the Free Software Foundation, either version 3",
        ),
        "LGPL-3.0": (
            "GNU Lesser General Public License, version 3",
            "GNU Lesser General Public License as published by the Free Software Foundation, either version 3",
        ),
        "MPL-2.0": (
            "Mozilla Public License, v. 2.0",
            "Mozilla Public License, version 2.0",
        ),
    },
    "restricted": {
        "CC-BY-NC-4.0": (
            "CC BY-NC 4.0",
            "Creative Commons Attribution-NonCommercial 4.0",
        ),
        "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
        "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
        "CC-BY-ND-4.0": ("CC BY-ND 4.0",),
        "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    },
}

TEMPLATES = tuple(
    LicenseTemplate(spdx_id, terms, text)
    for terms, licenses in _NOTICES.items()
    for spdx_id, texts in licenses.items()
    for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
)

"""Default notice templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license identifier and the text of a notice that declares it. Matching ignores case and punctuation."""

    license: str
    text: str


# Maps SPDX identifiers to the name used in one-line notices after "licensed under" or "released under".
_LICENSE_NAMES = {
    "AGPL-3.0": "the GNU Affero General Public License",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "BSL-1.0": "the Boost Software License",
    "CC0-1.0": "CC0 1.0",
    "EPL-2.0": "the Eclipse Public License 2.0",
    "GFDL-1.1-or-later": "the GNU Free Documentation License",
    "GPL-1.0-or-later": "the GNU General Public License",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License 2.0",
}

# Maps Creative Commons license abbreviations to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GPL_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version {} of the License"
)

# The opening sentences of standard license texts and file headers.
_GRANTS = {
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "GPL-2.0": _GPL_GRANT.format(2),
    "GPL-3.0": _GPL_GRANT.format(3),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "LicenseRef-BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction'
    ),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES = (
    *(Template(license, f"under {name}") for license, name in _LICENSE_NAMES.items()),
    *(
        Template(f"CC-{abbreviation}-{version}", f"{name} {version}")
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for name in (f"CC {abbreviation}", f"Creative Commons {full_name}")
    ),
    *map(Template._make, _GRANTS.items()),
)

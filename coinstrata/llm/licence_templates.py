"""Default notice templates for licence detection."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


class Template(NamedTuple):
    licence: str
    category: str
    text: str
    # Generic prefix that is not specific to a licence. A passage that shares only this prefix does not match.
    lead: str = ""


_SPDX_TAG = "SPDX-License-Identifier:"
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
)

# SPDX identifier, category, and the licence names used in one-line notices.
_LICENCE_NAMES = (
    ("MIT", "permissive", ("the MIT License",)),
    ("ISC", "permissive", ("the ISC License",)),
    (
        "Apache-2.0",
        "permissive",
        ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    ),
    ("BSD-2-Clause", "permissive", ("the BSD 2-Clause License",)),
    ("BSD-3-Clause", "permissive", ("the BSD 3-Clause License",)),
    ("MPL-2.0", "copyleft", ("the Mozilla Public License, version 2.0",)),
    ("GPL-2.0", "copyleft", ("the GNU General Public License, version 2",)),
    ("GPL-3.0", "copyleft", ("the GNU General Public License, version 3",)),
    ("LGPL-2.1", "copyleft", ("the GNU Lesser General Public License, version 2.1",)),
    ("LGPL-3.0", "copyleft", ("the GNU Lesser General Public License, version 3",)),
    ("AGPL-3.0", "copyleft", ("the GNU Affero General Public License, version 3",)),
    ("CC0-1.0", "public_domain", ("CC0 1.0", "CC0 1.0 Universal")),
)

# Creative Commons licence terms: abbreviation, full name and category.
_CREATIVE_COMMONS_TERMS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
)

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) "
    "any later version."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

# Standard licence headers and grants, quoted verbatim.
_STANDARD_TEXTS = (
    Template("All-Rights-Reserved", "reserved", "All rights reserved."),
    Template("All-Rights-Reserved", "reserved", "Alle Rechte vorbehalten."),
    Template("All-Rights-Reserved", "reserved", "Tous droits réservés."),
    Template("All-Rights-Reserved", "reserved", "Todos los derechos reservados."),
    Template(
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    Template(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "Apache-2.0",
        "permissive",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    Template("BSD-2-Clause", "permissive", _BSD_TERMS),
    Template(
        "BSD-3-Clause",
        "permissive",
        f"{_BSD_TERMS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    Template(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template("GPL-2.0", "copyleft", _GNU_HEADER.format("General", "2")),
    Template("GPL-3.0", "copyleft", _GNU_HEADER.format("General", "3")),
    Template("LGPL-2.1", "copyleft", _GNU_HEADER.format("Lesser General", "2.1")),
    Template("LGPL-3.0", "copyleft", _GNU_HEADER.format("Lesser General", "3")),
    Template("AGPL-3.0", "copyleft", _GNU_HEADER.format("Affero General", "3")),
)


def default_templates() -> list[Template]:
    """Return templates for the standard texts, each SPDX tag, and each notice prefix and licence name pair."""
    cc_licences = [
        (
            f"CC-{abbreviation}-{version}",
            category,
            (
                f"CC {abbreviation} {version}",
                f"a Creative Commons {full_name} {version} {scope} License",
            ),
        )
        for abbreviation, full_name, category in _CREATIVE_COMMONS_TERMS
        for version, scope in (("3.0", "Unported"), ("4.0", "International"))
    ]
    notices = [
        Template(licence, category, text, generic_prefix)
        for licence, category, names in (*_LICENCE_NAMES, *cc_licences)
        for text, generic_prefix in (
            (f"{_SPDX_TAG} {licence}", _SPDX_TAG),
            *(
                (f"{prefix} {name}.", f"{prefix} the")
                for prefix in _NOTICE_PREFIXES
                for name in names
            ),
        )
    ]
    return [*_STANDARD_TEXTS, *notices]

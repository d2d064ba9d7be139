"""Text templates for license detection."""

from __future__ import annotations

import re
from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """ASCII license text, with its required key phrases in square brackets.

    A *base* template contains only the name of a license family.
    """

    label: str
    wording: str
    is_base: bool = False

    def __post_init__(self) -> None:
        if not self.wording.isascii() or not any(is_key for _, is_key in self.words):
            raise ValueError(
                f"the template {self.label} must be ASCII and have a key phrase"
            )

    @property
    def words(self) -> list[tuple[str, bool]]:
        """The lowercased words, each paired with whether it belongs to a key phrase."""
        return [
            (word, part_index % 2 == 1)
            for part_index, part in enumerate(re.split(r"[\[\]]", self.wording.lower()))
            for word in re.findall("[a-z0-9]+", part)
        ]


# License family names, by label.
_LICENSE_FAMILIES = {
    "gpl": "GNU General Public License",
    "apache": "Apache License",
    "cc-by": "CC BY",
    "mit": "MIT License",
}
# Distinctive sentences from the standard notices of public licenses.
_NOTICES = (
    ("agpl", "[GNU Affero General Public License]"),
    ("all-rights-reserved", "[All rights reserved]"),
    ("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    ("apache-2.0", "[apache.org/licenses/LICENSE-2.0]"),
    (
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification,"
        " [are permitted] provided that the following conditions are met",
    ),
    (
        "bsd-3-clause",
        "may be used to [endorse or promote products derived from this software] without specific"
        " [prior written permission]",
    ),
    ("bsl-1.0", "[Boost Software License], Version 1.0"),
    ("cc-by", "[Creative Commons Attribution]"),
    ("cc-by-nc", "[CC BY-NC]"),
    ("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    ("cc-by-nd", "[CC BY-ND]"),
    ("cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"),
    ("cc-by-sa", "[CC BY-SA]"),
    ("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    ("cc0", "[CC0 1.0] Universal"),
    ("epl", "[Eclipse Public License]"),
    ("gfdl", "[GNU Free Documentation License]"),
    ("gpl-2.0", "[GNU General Public License, version 2]"),
    (
        "gpl-2.0",
        "[GNU General Public License] as published by the Free Software Foundation; either"
        " [version 2] of the License",
    ),
    ("gpl-3.0", "[GNU General Public License, version 3]"),
    (
        "gpl-3.0",
        "[GNU General Public License] as published by the Free Software Foundation, either"
        " [version 3] of the License",
    ),
    (
        "isc",
        "[Permission to use, copy, modify], and/or [distribute this software for any purpose] with"
        " or without fee is hereby granted",
    ),
    ("lgpl", "[GNU Lesser General Public License]"),
    ("lgpl", "[GNU Library General Public License]"),
    (
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy] of this"
        " software and associated documentation files",
    ),
    ("mpl", "[Mozilla Public License]"),
    (
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
# Labels that are also SPDX identifiers.
_SPDX_LABELS = (
    "apache-2.0",
    "bsd-3-clause",
    "gpl-2.0",
    "gpl-3.0",
    "isc",
    "mit",
    "unlicense",
)

STANDARD_TEMPLATES = (
    *(
        LicenseTemplate(label, f"[{name}]", is_base=True)
        for label, name in _LICENSE_FAMILIES.items()
    ),
    *(LicenseTemplate(label, wording) for label, wording in _NOTICES),
    *(
        LicenseTemplate(label, f"[SPDX-License-Identifier: {label}]")
        for label in _SPDX_LABELS
    ),
)

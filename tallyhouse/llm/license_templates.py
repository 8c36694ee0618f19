"""Text templates for license detection. Braces mark required key phrases."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern for the license ``label``. ``kind`` is ``name``, ``tag`` or ``notice``."""

    label: str
    kind: str
    wording: str


# License names that match anywhere in a document.
NAMES = (
    Template("mit", "name", "{MIT License}"),
    Template("apache", "name", "{Apache License}"),
    Template("gpl", "name", "{General Public License}"),
)

# SPDX identifier prefix for each label.
_SPDX_IDENTIFIERS = {
    "mit": "MIT",
    "apache": "Apache",
    "gpl": "GPL",
    "lgpl": "LGPL",
    "agpl": "AGPL",
    "bsd": "BSD",
    "mpl": "MPL",
    "isc": "ISC",
    "cc0": "CC0",
    "unlicense": "Unlicense",
}
TAGS = tuple(
    Template(label, "tag", f"{{SPDX-License-Identifier: {identifier}}}")
    for label, identifier in _SPDX_IDENTIFIERS.items()
)

# Opening text of the standard license notices and grants.
_NOTICES = {
    "mit": [
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), {to deal in the Software "
        "without restriction}"
    ],
    "apache": [
        "{Licensed to the Apache Software Foundation} (ASF) under one or more contributor license "
        "agreements",
        "{apache.org/licenses/LICENSE-2.0}",
    ],
    "gpl": ["under the terms of the {GNU GPL}"],
    "lgpl": ["GNU {Lesser General Public License}"],
    "agpl": ["GNU {Affero General Public License}"],
    "gfdl": ["{GNU Free Documentation License}"],
    "bsd": [
        "{Redistribution and use in source and binary forms}, with or without modification, {are "
        "permitted} provided that the following conditions are met"
    ],
    "mpl": ["subject to the terms of the {Mozilla Public License}"],
    "isc": [
        "{Permission to use, copy, modify}, and/or {distribute this software for any purpose with "
        "or without fee} is hereby granted"
    ],
    "unlicense": [
        "This is {free and unencumbered software} released into the {public domain}"
    ],
    "cc0": ["{CC0 1.0} Universal"],
    "cc-by": [
        "{CC BY 3.0}",
        "{CC BY 4.0}",
        "{Creative Commons Attribution 4.0} International",
    ],
    "cc-by-sa": ["{CC BY-SA}", "{Creative Commons Attribution-ShareAlike}"],
    "cc-by-nc": ["{CC BY-NC}", "{Creative Commons Attribution-NonCommercial}"],
    "cc-by-nd": ["{CC BY-ND}", "{Creative Commons Attribution-NoDerivatives}"],
    "all-rights-reserved": ["{All rights reserved}"],
}
NOTICES = tuple(
    Template(label, "notice", wording)
    for label, wordings in _NOTICES.items()
    for wording in wordings
)

TEMPLATES = NAMES + TAGS + NOTICES

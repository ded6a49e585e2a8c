"""Reference notice texts for detecting well-known licenses."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A license notice variant. A match requires all ``key_phrases`` near the rest of its text."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that are labelled wherever they occur, regardless of context.
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# License names used in one-line notices, keyed by lowercase SPDX id.
_LICENSE_NAMES = {
    "agpl-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "bsd-2-clause": ["BSD 2-Clause License"],
    "bsd-3-clause": ["BSD 3-Clause License"],
    "cc-by-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-nc-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"],
    "cc-by-nc-nd-4.0": [
        "CC BY-NC-ND 4.0",
        "Attribution-NonCommercial-NoDerivatives 4.0",
    ],
    "cc-by-nc-sa-4.0": ["CC BY-NC-SA 4.0", "Attribution-NonCommercial-ShareAlike 4.0"],
    "cc-by-nd-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"],
    "cc-by-sa-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"],
    "cc0-1.0": ["CC0 1.0"],
    "epl-2.0": ["Eclipse Public License 2.0"],
    "gpl-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "gpl-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "isc": ["ISC License"],
    "lgpl-2.1": ["GNU Lesser General Public License, version 2.1"],
    "lgpl-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "mit": ["MIT License"],
    "mpl-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
}

# Name and version substituted into the standard header of each GNU license.
_GNU_LICENSES = {
    "agpl-3.0": ("GNU Affero General Public License", "3"),
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
}

# Excerpts from licenses that files quote verbatim rather than reference by name.
_VERBATIM_NOTICES = (
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License, v. 2.0",),
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
)

NOTICES = (
    *_VERBATIM_NOTICES,
    *(
        Notice(label, f"{verb} under the {name}", (f"{verb} under", name))
        for label, names in _LICENSE_NAMES.items()
        for name in names
        for verb in ("licensed", "released", "distributed")
    ),
    *(
        Notice(label, f"SPDX-License-Identifier: {label}", (f"Identifier: {label}",))
        for label in _LICENSE_NAMES
    ),
    *(
        Notice(
            label,
            f"you can redistribute it and/or modify it under the terms of the {name} as published "
            f"by the Free Software Foundation, either version {version} of the License",
            (name, f"version {version} of the License"),
        )
        for label, (name, version) in _GNU_LICENSES.items()
    ),
)

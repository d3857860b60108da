"""Default notices for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A reference text that declares a license.

    Phrases between `[[` and `]]` distinguish it from similar licenses and must match word for word.
    """

    license: str
    text: str


# GNU licenses as (SPDX id, name, version, release date).
_GNU_LICENSES = (
    ("GPL-1.0", "General", "1", "February 1989"),
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
)

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard one-line notices and opening text of common licenses, labelled with their SPDX ids.
_TEXT_NOTICES = (
    Notice("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        Notice("MIT", f"{verb} under the [[MIT License]].")
        for verb in ("Distributed", "Licensed", "Released")
    ),
    Notice(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Notice("Apache-2.0", "Licensed under the [[Apache License, Version 2]].0"),
    Notice("Apache-2.0", "[[Apache License Version 2.0]], January 2004"),
    Notice(
        "LicenseRef-BSD",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    Notice(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    Notice(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the [[Mozilla]] Public License,"
        " v. [[2.0]].",
    ),
    Notice("MPL-2.0", "[[Mozilla Public License Version 2]].0"),
    Notice(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Notice("CC0-1.0", "[[CC0]] 1.0 Universal Public Domain Dedication"),
    *(
        Notice(
            spdx_id,
            template.format(f"[[GNU {name} Public License]]", f"[[version {version}]]"),
        )
        for spdx_id, name, version, release_date in _GNU_LICENSES
        for template in (
            "{} {}, " + release_date,
            "licensed under the {}, {}",
            "you can redistribute it and/or modify it under the terms of the {} as published by"
            " the Free Software Foundation, either {} of the License",
        )
    ),
    *(
        Notice(
            f"CC-{abbrev}-{version}",
            template.format(short=abbrev, name=name, version=version),
        )
        for abbrev, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for template in (
            "Licensed under [[CC {short} {version}]]",
            "licensed under a Creative [[Commons {name} {version}]]",
        )
    ),
)

# Additional ids that commonly appear in the SPDX-License-Identifier tags of source files.
_SPDX_ONLY_LICENSES = (
    "0BSD",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "BSL-1.0",
    "EPL-2.0",
    "MIT-0",
    "Zlib",
)

NOTICES = (
    *_TEXT_NOTICES,
    *(
        Notice(spdx_id, f"SPDX-License-[[Identifier: {spdx_id}]]")
        for spdx_id in sorted(
            {*_SPDX_ONLY_LICENSES, *(notice.license for notice in _TEXT_NOTICES)}
        )
        if not spdx_id.startswith("LicenseRef")
    ),
)

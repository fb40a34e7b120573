"""Templates for licence detection: licence names, SPDX tags and the opening text of standard notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Licence text to match. Phrases in square brackets are required; if there are none, the whole text is."""

    label: str
    text: str


# Names of the three most common licences.
BASE_PHRASES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

OTHER_PHRASES = (
    Template("lgpl", "Lesser General Public License"),
    Template("agpl", "Affero General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("bsd", "BSD License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "CC BY 3.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("apache", "SPDX-License-Identifier: Apache"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("lgpl", "SPDX-License-Identifier: LGPL"),
    Template("agpl", "SPDX-License-Identifier: AGPL"),
    Template("mpl", "SPDX-License-Identifier: MPL"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("isc", "SPDX-License-Identifier: ISC"),
)

NOTICES = (
    Template(
        "mit",
        "[Permission is hereby granted], [free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software [without restriction]",
    ),
    Template(
        "apache",
        "Licensed under the [Apache] License, [Version 2.0] (the License); you may not use this file except in "
        "compliance with the License",
    ),
    Template(
        "gpl",
        "This program is [free software]: you can redistribute it and/or modify it under the terms of the "
        "[GNU General Public] License as published by the Free Software Foundation",
    ),
    Template(
        "bsd",
        "[Redistribution and use] in [source and binary forms], with or without modification, [are permitted] "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee is hereby granted]",
    ),
    Template(
        "mpl",
        "This [Source Code Form] is subject to the terms of the [Mozilla Public] License, v. 2.0. If a copy of the "
        "MPL was not distributed with this file",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered] software released into the [public domain]",
    ),
    Template(
        "zlib",
        "[Permission is granted to anyone] to use this software for any purpose, including commercial applications, "
        "and to [alter it and redistribute it freely]",
    ),
)

TEMPLATES = (*BASE_PHRASES, *OTHER_PHRASES, *NOTICES)

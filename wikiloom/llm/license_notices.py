"""License names, excerpts and notice templates, used for matching and to generate training data."""

UNKNOWN = "unknown"

# Names that notices use for the licenses in each family.
LICENSE_NAMES = {
    "mit": (
        "MIT License",
        "MIT licensed",
        "License MIT",
        "License Identifier MIT",
        "Expat License",
    ),
    "apache": (
        "Apache License",
        "Apache License, Version 2.0",
        "Apache-2.0",
        "Apache Software License",
    ),
    "bsd": ("BSD License", "BSD 3-Clause", "BSD 2-Clause", "BSD-style license"),
    "isc": ("ISC License", "License Identifier ISC"),
    "mpl": ("Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"),
    "gpl": (
        "GNU General Public License",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv3 license",
        "GPLv2 license",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ),
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
    "cc-by": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution License",
    ),
    "cc-by-sa": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "Creative Commons Attribution-ShareAlike",
    ),
    "cc-by-nd": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Creative Commons Attribution-NoDerivs",
    ),
    "cc-by-nc": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 3.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
    ),
    "public-domain": (
        "CC0 1.0",
        "Creative Commons Zero",
        "Public Domain Dedication",
        "the Unlicense",
    ),
    "proprietary": ("proprietary license",),
}

# Distinctive sentences from each family's standard license text.
LICENSE_EXCERPTS = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "apache": (
        "you may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at",
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "mpl": (
        "If a copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    "gpl": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
        "you can redistribute it and/or modify it under the terms of the GNU Library General "
        "Public License as published by the Free Software Foundation",
    ),
    "agpl": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file is strictly prohibited.",
    ),
}

# Templates for notices that declare a license by name.
NOTICE_TEMPLATES = (
    "{}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This program is distributed under the terms of the {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by the {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Copyright 2021 the authors. All rights reserved. Licensed under the {}.",
)

# Templates for sentences that mention a license without granting it.
MENTION_TEMPLATES = (
    "We compared {} and other options.",
    "Lawyers have long debated the {}.",
    "This article explains what the {} means.",
    "There are alternatives, such as the {}.",
    "This work is not licensed under the {}.",
    "It was never released under the {}.",
)

# Hard negatives: licenses outside the supported families, and text that only resembles a notice.
NON_TARGET_LICENSE_NAMES = (
    "Eclipse Public License 2.0",
    "European Union Public Licence",
    "Artistic License 2.0",
    "Open Government Licence, version 3",
    "GNU Free Documentation License",
    "Boost Software License 1.0",
    "same license as the original",
    "license in the root folder",
)
NON_LICENSE_SENTENCES = (
    "She studied at MIT and later earned a pilot license.",
    "Wir fahren mit dem Zug und mit dem Bus.",
    "The Apache web server runs on GNU and BSD systems.",
    "Apache Spark version 4.0 was released in May.",
    "The general public may apply for a license.",
    "All seats are reserved, and all human rights matter.",
    "The House of Commons debated creative work and its attribution.",
    "Send a copy by mail, with the team in cc.",
    "Permission was granted to use the software in the library.",
    "The domain is public and the files are confidential.",
)

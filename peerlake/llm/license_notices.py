"""Default phrases and notice templates for license scans."""

# Phrases that identify a license when matched as consecutive words, mapped to their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Standard short notices and distinctive sentences from public licenses, keyed by label.
NOTICES = {
    "agpl": [
        "licensed under the GNU Affero General Public License",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General"
        " Public License",
    ],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following"
        " disclaimer",
    ],
    "cc-by-4.0": [
        "licensed under a Creative Commons Attribution 4.0 International License"
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "cc-by-sa": ["Licensed under CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0 Universal Public Domain Dedication"],
    "gpl-2.0": ["GNU General Public License, version 2"],
    "gpl-3.0": ["GNU General Public License, version 3"],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies",
    ],
    "lgpl": ["under the terms of the GNU Lesser General Public License"],
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}

"""Default templates for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    text: str
    is_name: bool = False


# Licence names and short phrases, which require a complete, contiguous match.
_NAMES = {
    "agpl": ["affero general public license"],
    "apache": ["apache license", "SPDX-License-Identifier: Apache-2.0"],
    "bsd": ["bsd license", "bsd 2 clause", "bsd 3 clause"],
    "cc-by": ["cc by 3.0", "cc by 4.0", "creative commons attribution 4.0"],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike"],
    "cc0": ["cc0 1.0"],
    "gpl": ["general public license", "SPDX-License-Identifier: GPL"],
    "isc": ["isc license"],
    "lgpl": ["lesser general public license"],
    "mit": ["mit license", "SPDX-License-Identifier: MIT"],
    "mpl": ["mozilla public license"],
    "proprietary": ["all rights reserved"],
}

# Grant clauses and standard notices of common licences, as officially published.
_NOTICES = {
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: 1. Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software""",
}

LICENSE_TEMPLATES = (
    *(
        Template(label, name, is_name=True)
        for label, names in _NAMES.items()
        for name in names
    ),
    *(Template(label, text) for label, text in _NOTICES.items()),
)

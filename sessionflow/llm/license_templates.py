"""Default phrase and notice templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """License text and its label. Matches of ``base`` phrases are also counted separately."""

    label: str
    text: str
    base: bool = False


BASE_PHRASES = (
    Template("cc-by", "cc by", base=True),
    Template("gpl", "general public license", base=True),
    Template("reserved", "all rights reserved", base=True),
)

# Names and identifiers used to refer to common licenses.
_NAMES = {
    "agpl": ["Affero General Public License"],
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "bsd-2-clause": ["BSD-2-Clause"],
    "bsd-3-clause": ["BSD-3-Clause"],
    "cc-by": ["Creative Commons Attribution", "creativecommons.org/licenses/by"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0", "creativecommons.org/publicdomain/zero"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl-2.0": ["General Public License, version 2", "GPL-2.0"],
    "gpl-3.0": ["General Public License, version 3", "GPL-3.0"],
    "lgpl": ["Lesser General Public License"],
    "mit": ["MIT License", "SPDX-License-Identifier: MIT"],
    "mpl-2.0": ["Mozilla Public License, version 2.0", "MPL-2.0"],
}

_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
    as published by the Free Software Foundation, either version 3 of the License, or (at your
    option) any later version. This program is distributed in the hope that it will be useful, but
    WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
    PARTICULAR PURPOSE. See the GNU {name} for more details."""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# The standard notice or grant text of each license, as published by the license steward.
_NOTICES = {
    "agpl": _GNU_NOTICE.format(name="Affero General Public License"),
    "apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS""",
    "bsd-2-clause": _BSD_CONDITIONS,
    "bsd-3-clause": f"""{_BSD_CONDITIONS}
        3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written
        permission.""",
    "gpl": _GNU_NOTICE.format(name="General Public License"),
    "isc": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "lgpl": _GNU_NOTICE.format(name="Lesser General Public License"),
    "mit": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions""",
    "mpl-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at""",
    "unlicense": """
        This is free and unencumbered software released into the public domain. Anyone is free to
        copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
}

TEMPLATES = (
    *BASE_PHRASES,
    *(Template(label, name) for label, names in _NAMES.items() for name in names),
    *(Template(label, notice) for label, notice in _NOTICES.items()),
)

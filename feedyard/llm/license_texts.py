"""Wordings that grant the use of a work, as templates, by the short name of their license.

Only words count: case of A-Z, punctuation and line breaks make no difference.
``[...]`` may be left out, ``{n}`` stands for up to n words of any kind, and
``{a|b}`` for one of the wordings given.
"""

#: Short mentions of a license.
MENTIONS = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

_GRANTED = "{licensed|released|distributed|available|published} under"

_WARRANTY_BSD = """
THIS SOFTWARE IS PROVIDED BY {12} AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {12} BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE
"""

_SOURCE_AND_BINARY = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: [1] Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. [2] Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

#: Statements, notices and whole license texts.
WORDINGS = [
    ("mit", f"{_GRANTED} the [terms of the] mit license"),
    ("apache-2", f"{_GRANTED} the [terms of the] apache license [version] 2 [0]"),
    ("gpl-3", f"{_GRANTED} the [terms of the] gnu general public license [version] {{3|v3}} [0]"),
    ("gpl-2", f"{_GRANTED} the [terms of the] gnu general public license [version] {{2|v2}} [0]"),
    ("cc-by-nc", f"{_GRANTED} [a|the] cc by nc {{4|3|2}} {{0|5}}"),
    ("cc-by-nc", f"{_GRANTED} {{a|the}} creative commons attribution {{noncommercial|non commercial}} {{4|3|2}} {{0|5}} [international|unported|generic] license"),
    ("cc-by", f"{_GRANTED} {{a|the}} creative commons attribution {{4|3|2}} {{0|5}} [international|unported|generic] license"),
    (
        "mit",
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice [(including the next paragraph)] shall be
        included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
        WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
        FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {12} BE LIABLE FOR ANY CLAIM, DAMAGES
        OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
        WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE
        """,
    ),
    (
        "isc",
        """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE
        IS PROVIDED "AS IS" AND {8} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS
        """,
    ),
    ("bsd-2", _SOURCE_AND_BINARY + _WARRANTY_BSD),
    (
        "bsd-3",
        _SOURCE_AND_BINARY
        + """
        [3] Neither the name of {12} nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission.
        """
        + _WARRANTY_BSD,
    ),
    (
        "apache-2",
        """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at {12} Unless required by applicable law or agreed to
        in writing, software distributed under the License is distributed on an "AS IS" BASIS
        """,
    ),
    (
        "gpl-3",
        """
        free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as
        published by the Free Software Foundation, {either version 3 of the License, or (at your option) any later
        version|version 3}
        """,
    ),
    (
        "mpl-2",
        """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at
        """,
    ),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]

"""Text templates for detecting common licenses, labelled with their SPDX identifiers."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license notice template. Its ``required`` words distinguish it from similar licenses."""

    license: str
    text: str
    required: str = ""


# (SPDX identifier, name used in one-line notices, required words from that name)
_NAMES = [
    ("MIT", "the MIT License", "MIT"),
    ("ISC", "the ISC License", "ISC"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0", "Mozilla 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "General 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "General 3"),
    ("LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("CC0-1.0", "CC0 1.0 Universal", "CC0"),
]

# Creative Commons license abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Standard grant clauses and file headers, as specified by each license.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the
Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""
_GNU = """is free software: you can redistribute it and/or modify it under the terms of {name} as
published by the Free Software Foundation, either {version} of the License, or (at your option)
any later version."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""


def _notices() -> list[Template]:
    names = list(_NAMES)
    for code, full_name in _CREATIVE_COMMONS.items():
        names.append((f"CC-{code}-4.0", f"CC {code} 4.0", f"CC {code} 4"))
        title = f"a Creative Commons {full_name} 4.0 International License"
        names.append((f"CC-{code}-4.0", title, f"{full_name} 4"))
    return [
        Template(spdx_id, f"{verb} under {name}", required)
        for spdx_id, name, required in names
        for verb in ("Licensed", "Released", "Distributed")
    ]


def _gnu_headers() -> list[Template]:
    gnu_licenses = (
        (spdx_id, *name.split(", "), required)
        for spdx_id, name, required in _NAMES
        if "GNU" in name
    )
    return [
        Template(spdx_id, _GNU.format(name=name, version=version), required)
        for spdx_id, name, version, required in gnu_licenses
    ]


TEMPLATES = (
    *_notices(),
    *_gnu_headers(),
    Template("MIT", _MIT),
    Template("ISC", _ISC),
    Template("BSD-2-Clause", _BSD),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    Template("Apache-2.0", _APACHE, "Apache 2"),
    Template("MPL-2.0", _MOZILLA, "Mozilla 2"),
    Template("Unlicense", _UNLICENSE),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

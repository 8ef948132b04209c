"""Notices, titles and passages of well-known public licences, by label, as the scan looks for them.

Words in square brackets set a licence apart from its siblings: a template counts
only where each bracket's words stand together.
"""


def _creative_commons() -> dict[str, list[str]]:
    variants = {
        "cc-by": ["Attribution"],
        "cc-by-nc": ["Attribution-NonCommercial"],
        "cc-by-nc-nd": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
        "cc-by-nc-sa": ["Attribution-NonCommercial-ShareAlike"],
        "cc-by-nd": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
        "cc-by-sa": ["Attribution-ShareAlike"],
    }
    versions = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
    return {
        label: [f"This work is licensed under a Creative [Commons {name} {v}] {area} License" for name in names for v, area in versions.items()]
        + [f"Licensed under [{label} {v}]" for v in versions]
        for label, names in variants.items()
    }


def _gnu(name: str, version: str, date: str) -> list[str]:
    return [
        f"licensed [under the GNU {name}, version {version}]",
        f"licensed [under the terms of the GNU {name}, version {version}]",
        f"[GNU {name} Version {version}, {date}]",
        f"redistribute it and/or modify it under the terms of the [GNU {name} version {version}] as published by the Free Software Foundation",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"[GNU {name}] as published by the Free Software Foundation, either [version {version} of the License], or (at your "
        "option) any later version",
    ]


TEMPLATES = {
    **_creative_commons(),
    "agpl-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "apache-2.0": [
        "Licensed under the [Apache License, Version 2.0]",
        "[Apache License Version 2.0, January 2004]",
        "Licensed under the [Apache License, Version 2.0] (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution",
    ],
    "bsl-1.0": [
        "Permission is hereby granted, free of charge, to any [person or organization] obtaining a copy of the software "
        "and accompanying documentation covered by this license",
    ],
    "cc0-1.0": [
        "has waived all copyright and related or neighboring rights to this work",
        "[CC0 1.0] Universal",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders "
        "all of Affirmer's Copyright and Related Rights",
    ],
    "epl-1.0": [
        "This program and the accompanying materials are made available under the terms of the "
        "[Eclipse Public License v1.0] which accompanies this distribution",
        "[Eclipse Public License v 1.0] The accompanying program is provided under the terms of this Eclipse Public License",
    ],
    "epl-2.0": [
        "This program and the accompanying materials are made available under the terms of the "
        "[Eclipse Public License 2.0] which is available at",
        "[Eclipse Public License v 2.0] The accompanying program is provided under the terms of this Eclipse Public License",
    ],
    "gpl-1.0": _gnu("General Public License", "1", "February 1989"),
    "gpl-2.0": _gnu("General Public License", "2", "June 1991"),
    "gpl-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above [copyright notice and this permission notice appear in all copies]",
    ],
    "lgpl-2.0": _gnu("Library General Public License", "2", "June 1991"),
    "lgpl-2.1": _gnu("Lesser General Public License", "2.1", "February 1999"),
    "lgpl-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "mit": [
        "Released under the [MIT License]",
        "Permission is hereby granted, free of charge, to any [person obtaining a copy] of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        "The above copyright notice and this permission notice [shall be included in all copies or substantial portions of the Software]",
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited to "
        "the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the "
        "[authors or copyright holders be liable] for any claim, damages or other liability",
    ],
    "mpl-1.1": ["The contents of this file are subject to the [Mozilla Public License Version 1.1]", "[Mozilla Public License Version 1.1 1. Definitions]"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]", "[Mozilla Public License Version 2.0 1. Definitions]"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}

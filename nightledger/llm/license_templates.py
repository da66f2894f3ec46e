"""License families supported by the scanner, with their names and excerpts from their published notices."""

from __future__ import annotations

from typing import NamedTuple


class Family(NamedTuple):
    names: tuple[str, ...]
    spdx_ids: tuple[str, ...] = ()
    notices: tuple[str, ...] = ()

    def templates(self) -> list[str]:
        declarations = [
            notice_format.format(name)
            for notice_format in _NOTICE_FORMATS
            for name in self.names
        ]
        return [
            *declarations,
            *(f"SPDX-License-Identifier: {spdx_id}" for spdx_id in self.spdx_ids),
            *self.notices,
        ]


# Common phrasings of a license declaration.
_NOTICE_FORMATS = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "The content is made available under {}.",
)


def _build_cc_family(code: str, conditions: str) -> Family:
    long_name = f"Creative Commons {conditions}"
    return Family(
        (
            f"CC {code} 4.0",
            f"the {long_name} License",
            f"a {long_name} 4.0 International License",
        ),
        (f"CC-{code}-4.0",),
    )


def _build_gnu_family(code: str, name: str) -> Family:
    notice = (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"{name} as published by the Free Software Foundation"
    )
    names = (
        f"the {name}",
        f"the {name}, version 3",
        f"the GNU {code}",
        f"the {code} v3",
        f"{code}v3",
    )
    copy_notice = (
        f"You should have received a copy of the {name} along with this program."
    )
    return Family(names, (f"{code}-3.0", f"{code}-3.0-or-later"), (notice, copy_notice))


FAMILIES = {
    "MIT": Family(
        ("the MIT License", "the MIT Licence", "an MIT-style license"),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    "Apache": Family(
        (
            "the Apache License, Version 2.0",
            "the Apache 2.0 License",
            "Apache License 2.0",
        ),
        ("Apache-2.0",),
        (
            "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
            "Licensed to the Apache Software Foundation under one or more contributor license agreements.",
        ),
    ),
    "BSD": Family(
        ("the BSD License", "the BSD 3-Clause License", "a BSD-style license"),
        ("BSD-3-Clause",),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
        ),
    ),
    "MPL": Family(
        ("the Mozilla Public License", "the MPL 2.0"),
        ("MPL-2.0",),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "GPL": _build_gnu_family("GPL", "GNU General Public License"),
    "LGPL": _build_gnu_family("LGPL", "GNU Lesser General Public License"),
    "AGPL": _build_gnu_family("AGPL", "GNU Affero General Public License"),
    "CC-BY": _build_cc_family("BY", "Attribution"),
    "CC-BY-SA": _build_cc_family("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _build_cc_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": _build_cc_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA": _build_cc_family("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND": _build_cc_family(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "public-domain": Family(
        ("CC0 1.0 Universal", "the Unlicense"),
        ("Unlicense",),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work has been dedicated to the public domain.",
        ),
    ),
    "proprietary": Family(
        ("a proprietary license",),
        notices=(
            "All rights reserved.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
}

# Text that resembles the families above but belongs to none of them: other licenses and ordinary prose.
HARD_NEGATIVES = Family(
    (
        "the Eclipse Public License, version 2.0",
        "the Artistic License",
        "the Boost Software License, Version 1.0",
        "the Open Government Licence",
        "the European Union Public Licence",
        "the GNU Free Documentation License",
        "the SIL Open Font License",
        "the zlib License",
        "a separate agreement",
    ),
    ("EPL-2.0", "Zlib", "ISC"),
    (
        "The suspect was released under the supervision of the court.",
        "The restaurant is licensed to sell wine to the general public.",
        "All seats are reserved, and all rights of way are marked.",
        "She studied at MIT and later wrote a history of the Apache.",
        "You may not drive without a license or park without permission.",
    ),
)

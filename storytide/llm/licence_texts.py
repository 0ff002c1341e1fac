"""Common names and standard text of licence families, and synthetic examples built from them."""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

# Additional class labels: licence terms that match no known family, and non-licence text.
UNKNOWN = "unknown"
NO_LICENCE = "none"

GNU_NOTICES = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} License as published by the Free Software Foundation.",
    "You should have received a copy of the GNU {} License along with this program.",
)


class LicenceFamily(NamedTuple):
    names: tuple[str, ...]
    sentences: tuple[str, ...] = ()


def _build_creative_commons_family(code: str, *titles: str) -> LicenceFamily:
    full_names = [f"Creative Commons {title}" for title in titles]
    return LicenceFamily(
        (f"CC {code}", f"creativecommons.org/licenses/{code.lower()}", *full_names)
    )


def _build_gnu_family(code: str, titles: list[str], *preambles: str) -> LicenceFamily:
    names = [
        f"GNU {title} {spelling}"
        for title in titles
        for spelling in ("License", "Licence")
    ]
    notices = [notice.format(title) for title in titles for notice in GNU_NOTICES]
    return LicenceFamily(
        (*names, code, f"GNU {code}", f"{code}v2", f"{code}v3"), (*notices, *preambles)
    )


LICENCE_FAMILIES = {
    "MIT": LicenceFamily(
        (
            "MIT License",
            "MIT Licence",
            "License: MIT",
            "Identifier: MIT",
            "Expat License",
        ),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without "
            "restriction.",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        ),
    ),
    "Apache": LicenceFamily(
        ("Apache License", "Apache Licence", "Apache-2.0", "Apache Software License"),
        (
            "Licensed under the Apache License, Version 2.0; you may not use this file except in "
            "compliance with the License.",
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenceFamily(
        (
            "BSD License",
            "BSD Licence",
            "BSD-2-Clause",
            "BSD-3-Clause",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met.",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
        ),
    ),
    "ISC": LicenceFamily(
        ("ISC License", "ISC Licence", "Identifier: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted.",
        ),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "MPL-2.0", "MPL 1.1"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "If a copy of the MPL was not distributed with this file, You can obtain one.",
        ),
    ),
    "GPL": _build_gnu_family(
        "GPL",
        ["General Public"],
        "The GNU General Public License is a free, copyleft license for software and other kinds "
        "of works.",
    ),
    "LGPL": _build_gnu_family(
        "LGPL",
        ["Lesser General Public", "Library General Public"],
        "This version of the GNU Lesser General Public License incorporates the terms and "
        "conditions of version 3 of the GNU General Public License.",
    ),
    "AGPL": _build_gnu_family("AGPL", ["Affero General Public"]),
    "GFDL": LicenceFamily(
        ("GNU Free Documentation License", "GFDL", "GNU FDL"),
        (
            "Permission is granted to copy, distribute and/or modify this document under the terms "
            "of the GNU Free Documentation License.",
        ),
    ),
    "CC-BY": _build_creative_commons_family("BY", "Attribution"),
    "CC-BY-SA": _build_creative_commons_family(
        "BY-SA", "Attribution-ShareAlike", "Attribution-Share Alike"
    ),
    "CC-BY-ND": _build_creative_commons_family(
        "BY-ND", "Attribution-NoDerivatives", "Attribution-NoDerivs"
    ),
    "CC-BY-NC": _build_creative_commons_family(
        "BY-NC", "Attribution-NonCommercial", "Attribution-Non Commercial"
    ),
    "CC-BY-NC-SA": _build_creative_commons_family(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND": _build_creative_commons_family(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "public-domain": LicenceFamily(
        ("CC0", "Unlicense", "Public Domain Dedication", "Creative Commons Zero"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is in the public domain.",
            "Dedicated to the public domain.",
            "Affirmer voluntarily elects to apply CC0 to the Work and publicly distribute the Work "
            "under its terms.",
        ),
    ),
    "proprietary": LicenceFamily(
        ("proprietary license",),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "No part of this publication may be reproduced without prior written permission.",
            "Unauthorized copying of this file is strictly prohibited.",
        ),
    ),
}

# Licence notice templates, and suffixes that may follow the licence name.
NOTICE_TEMPLATES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Published under a {}.",
    "This work is licensed under the {}.",
    "This project is made available under the terms of the {}.",
    "Distributed under the {}; see the LICENSE file for details.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by the {}.",
    "Copyright (c) 2019 the authors, {}.",
    "You may share and reuse this content in accordance with the {}.",
)
NAME_SUFFIXES = (
    "",
    "",
    " License",
    " 3.0",
    " 4.0",
    " 4.0 International",
    ", Version 2.0",
    ", version 3",
)
OTHER_LICENCES = (
    "{} License",
    "{} Licence",
    "{} Public License",
    "{} Software License",
    "{} Community License Agreement",
    "{} Open Data Licence",
    "{} General Terms of Use License",
)

# Synthetic non-licence sentences that share vocabulary with licences.
HARD_NEGATIVES = (
    "She studied at MIT and teaches computer science there now.",
    "The Apache lived in the Southwest long before the railway came.",
    "Restart the Apache server after you modify this file.",
    "The motorist lost his license after the accident.",
    "The restaurant is licensed to serve wine.",
    "You need a licence to fish in this lake.",
    "The museum is open to the general public, free of charge.",
    "The gnu is a large antelope.",
    "All tables are reserved tonight.",
    "The court upheld the rights of all workers.",
    "The bill passed the House of Commons with creative accounting.",
    "The prisoner was released under the terms of the treaty.",
    "Version 2.0 of the software was released with 3 new features.",
    "Mozilla published version 4.0 of its browser, which also runs on BSD.",
    "Please cc me on the reply by Monday.",
    "The attribution of the painting is disputed.",
    "Ask your parents for permission to use the car.",
    "The domain is public, and the source code is available.",
    "Copyright law differs from country to country.",
    "A team at MIT built the robot in one summer.",
    "This work is the first part of a program of research.",
)


def generate_labelled_examples(
    seed: int, n_folds: int
) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(label, paragraph, is_held_out)`` for templated notices and augmented sentences.

    Sentences are augmented by random word dropout. One in every ``n_folds`` templates and hard
    negatives is held out, along with all examples generated from it.
    """
    rng = random.Random(seed)
    held_out = {
        *NOTICE_TEMPLATES[n_folds - 1 :: n_folds],
        *HARD_NEGATIVES[n_folds - 1 :: n_folds],
    }

    def augment(sentence: str) -> Iterator[str]:
        words = sentence.split()
        for index in range(len(NOTICE_TEMPLATES)):
            sampled_words = [
                word for word in words if len(words) < 8 or rng.random() > 0.15
            ]
            # Append a dummy token so that each variant is a distinct example.
            yield " ".join([*sampled_words, f"x{index}"])

    for label, family in LICENCE_FAMILIES.items():
        for template, name in product(NOTICE_TEMPLATES, family.names):
            yield label, template.format(
                name + rng.choice(NAME_SUFFIXES)
            ), template in held_out
        for sentence in family.sentences:
            yield from ((label, variant, False) for variant in augment(sentence))
            yield label, f"Copyright (c) 2019 the authors. {sentence}", False
    for index, (template, name_template) in enumerate(
        product(NOTICE_TEMPLATES * 2, OTHER_LICENCES)
    ):
        name = name_template.format(f"Name{index}") + rng.choice(NAME_SUFFIXES)
        yield UNKNOWN, template.format(name), template in held_out
    for sentence in HARD_NEGATIVES:
        yield from (
            (NO_LICENCE, variant, sentence in held_out) for variant in augment(sentence)
        )

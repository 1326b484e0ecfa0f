"""Notice templates for common licences, and labelled training paragraphs generated from them."""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

UNKNOWN = "unknown"

# Number of paragraphs generated from each template.
VARIANTS = 16

# Long notices are often line-wrapped, so training uses overlapping windows of this many words.
LINE_WORDS = 10


class LicenseTemplate(NamedTuple):
    """A licence family's SPDX identifiers, names (as used after "under") and standard sentences."""

    identifiers: str = ""
    names: tuple[str, ...] = ()
    sentences: tuple[str, ...] = ()


# Creative Commons licence versions, and the spelling variants of each condition.
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_CC_CONDITIONS = {
    "BY": ("Attribution",),
    "NC": ("NonCommercial", "Non-Commercial"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivative Works"),
    "SA": ("ShareAlike", "Share Alike"),
}


def _build_cc_template(*codes: str) -> LicenseTemplate:
    """Build a Creative Commons template with titles, short codes (as in photo credits) and URLs."""
    names, sentences = [], []
    for code in codes:
        names.append(f"CC {code}")
        for conditions in product(*(_CC_CONDITIONS[part] for part in code.split("-"))):
            title = f"Creative Commons {'-'.join(conditions)}"
            names += [f"a {title}", f"the {title}"]
        sentences += [f"CC {code} {version}" for version in _CC_VERSIONS]
        sentences.append(f"creativecommons.org/licenses/{code.lower()}/")
    return LicenseTemplate(
        " ".join(f"CC-{code}-4.0" for code in codes), tuple(names), tuple(sentences)
    )


def _build_gnu_template(code: str, title: str, *versions: str) -> LicenseTemplate:
    short_names = [
        f"{article}{code}v{version[0]}"
        for version in versions
        for article in ("", "the ")
    ]
    return LicenseTemplate(
        " ".join(
            f"{code}-{version}{suffix}"
            for version in versions
            for suffix in ("", "-or-later")
        ),
        (f"the GNU {title}", f"the GNU {code}", f"the {code}", *short_names),
        (f"You should have received a copy of the GNU {title}",),
    )


# The public names and the standard wording of each licence family.
FAMILIES = {
    "AGPL": _build_gnu_template("AGPL", "Affero General Public License", "3.0"),
    "Apache": LicenseTemplate(
        "Apache-2.0",
        ("the Apache License, Version 2.0", "the Apache License", "Apache 2.0"),
        (
            "you may not use this file except in compliance with the License",
            "Unless required by applicable law or agreed to in writing, software distributed under "
            'the License is distributed on an "AS IS" BASIS',
        ),
    ),
    "BSD": LicenseTemplate(
        "BSD-2-Clause BSD-3-Clause",
        ("the BSD License", "the BSD 3-Clause License", "a BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer.",
            "governed by a BSD-style license",
        ),
    ),
    "CC-BY": _build_cc_template("BY"),
    "CC-BY-NC": _build_cc_template("BY-NC", "BY-NC-SA", "BY-NC-ND"),
    "CC-BY-ND": _build_cc_template("BY-ND"),
    "CC-BY-SA": _build_cc_template("BY-SA"),
    "GPL": _build_gnu_template("GPL", "General Public License", "2.0", "3.0"),
    "LGPL": _build_gnu_template("LGPL", "Lesser General Public License", "2.1", "3.0"),
    "MIT": LicenseTemplate(
        "MIT",
        ("the MIT License", "the MIT licence", "an MIT-style license"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
            "governed by an MIT-style license",
        ),
    ),
    "MPL": LicenseTemplate(
        "MPL-2.0",
        ("the Mozilla Public License", "MPL 2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "proprietary": LicenseTemplate(
        sentences=(
            "All rights reserved.",
            "No part of this publication may be reproduced without prior written permission",
        )
    ),
    "public-domain": LicenseTemplate(
        "CC0-1.0 Unlicense",
        ("CC0 1.0", "the Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "dedicated to the public domain",
            "creativecommons.org/publicdomain/zero/",
        ),
    ),
}

# Hard negatives, labelled unknown: other licences, and text that only resembles a notice.
_OTHER_LICENSES = LicenseTemplate(
    "EPL-2.0 Zlib Artistic-2.0 BSL-1.0 EUPL-1.2 OFL-1.1 GFDL-1.3-only",
    (
        "the Eclipse Public License 2.0",
        "the Artistic License",
        "the Boost Software License, Version 1.0",
        "the Open Government Licence 3.0",
        "the GNU Free Documentation License",
        "a commercial agreement",
        "section 4.0 of the act",
    ),
    (
        "Students at MIT run an Apache server for the general public",
        "A driving license is required, and all seats are reserved",
        "The House of Commons debated the rights of creative workers",
        "Wir fahren mit dem Zug, und sie kommt mit",
        "Send a copy by mail, and cc the editor by Friday",
        "Put the whole team in cc by Monday",
        "A non-commercial club, in which all share alike, needs no attribution",
    ),
)

_LICENSE_FIELDS = ("SPDX-License-Identifier", "License")
_NOTICE_PREFIXES = (
    "",
    "This work is",
    "This file is",
    "The text is",
    "Copyright 2020 The Authors.",
)
_NOTICE_VERBS = (
    "licensed",
    "released",
    "distributed",
    "available",
    "published",
    "provided",
)
_NOTICE_SUFFIXES = (
    *("", "", "License", "version 2", "version 3", "or later", "See the file LICENSE."),
    *("2.5 Generic", "3.0 Unported", "4.0 International"),
)


def templates(license_template: LicenseTemplate) -> list[str]:
    """Return the reference texts used to confirm that a paragraph belongs to this family."""
    return [
        *(
            f"{field}: {spdx_id}"
            for spdx_id, field in product(
                license_template.identifiers.split(), _LICENSE_FIELDS
            )
        ),
        *(f"licensed under {name}" for name in license_template.names),
        *license_template.sentences,
    ]


def generate_labelled_paragraphs() -> Iterator[tuple[str, str]]:
    """Yield ``(family, paragraph)`` variants of each template, slicing long ones into windows."""
    rng = random.Random(0)
    for family, license_template in {**FAMILIES, UNKNOWN: _OTHER_LICENSES}.items():
        for text in templates(license_template):
            for variant in range(VARIANTS):
                verb_phrase = f"{rng.choice(_NOTICE_VERBS)} under {rng.choice(('', '', 'the terms of'))}"
                words = text.replace("licensed under", verb_phrase).split()
                if len(words) > 1.6 * LINE_WORDS:
                    start = variant % 7 * (len(words) - LINE_WORDS) // 6
                    words = words[start : start + LINE_WORDS]
                yield family, " ".join(
                    [rng.choice(_NOTICE_PREFIXES), *words, rng.choice(_NOTICE_SUFFIXES)]
                )

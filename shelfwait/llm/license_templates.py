"""Templates for matching license notices in text."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice pattern and the ``label`` assigned to its matches.

    Square brackets in ``text`` mark the key phrases, which a notice must contain verbatim. A few of
    the surrounding words may be missing. A text without brackets is a single key phrase.
    """

    label: str
    text: str


# The three shortest phrases that identify a license on their own.
BASE_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# The standard notices and opening sentences of common licenses, as published by their authors.
NOTICES = (
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files (the Software), [to deal in the Software "
        "without restriction]",
    ),
    Template(
        "bsl-1",
        "[Permission is hereby granted, free of charge], to any [person or organization] obtaining "
        "a copy of the software and [accompanying documentation covered by this license]",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or [distribute this software for any purpose with "
        "or without fee] is hereby granted, [provided that the above copyright notice]",
    ),
    Template(
        "bsd-2-clause",
        "[Redistributions in binary form must reproduce] the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or [other materials "
        "provided with the distribution]",
    ),
    Template(
        "bsd-3-clause",
        "[Redistributions in binary form must reproduce] the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or [other materials "
        "provided with the distribution]. Neither the name of the holder nor its contributors may "
        "[be used to endorse or promote products]",
    ),
    Template(
        "zlib",
        "[Permission is granted to anyone to use this software] for any purpose, including "
        "commercial applications, and [to alter it and redistribute it freely]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the public domain",
    ),
    Template("apache-2", "apache.org/licenses/LICENSE-2.0"),
    Template("apache-2", "Apache 2.0 license"),
    Template("bsl-1", "Boost Software License, Version 1"),
    Template("bsd-2-clause", "BSD 2-Clause"),
    Template("bsd-3-clause", "BSD 3-Clause"),
    Template("cc0", "CC0 1.0"),
    Template("cc0", "creativecommons.org/publicdomain/zero"),
    Template("all-rights-reserved", "All rights reserved"),
)

# Licenses that are cited by name and version: label, name and the versions in use.
VERSIONED_LICENSES = (
    ("gpl", "GNU General Public License", ("2", "3")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("agpl", "GNU Affero General Public License", ("3",)),
    ("gfdl", "GNU Free Documentation License", ("1.2", "1.3")),
    ("mpl", "Mozilla Public License", ("1.1", "2")),
    ("epl", "Eclipse Public License", ("1", "2")),
)

# The Creative Commons licenses: code and full name.
CREATIVE_COMMONS = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)


def standard_templates() -> tuple[Template, ...]:
    """Return ``BASE_PHRASES``, followed by ``NOTICES`` and the usual ways to cite each license."""
    templates = [*BASE_PHRASES, *NOTICES]
    for family, name, versions in VERSIONED_LICENSES:
        patterns = [
            f"{name}, version %s",
            f"{name} v. %s",
            f"{name} v%s",
            f"version %s of the {name}",
        ]
        if name.startswith("GNU"):
            patterns += [
                f"[{name}] as published by the Free Software Foundation; either [version %s]"
            ]
        templates += [
            Template(f"{family}-{version}", pattern % version)
            for version in versions
            for pattern in patterns
        ]
    for code, name in CREATIVE_COMMONS:
        # A bare "cc by" also occurs in ordinary prose, so require a version number after it.
        abbreviations = (
            [f"CC {code.upper()}"]
            if "-" in code
            else [f"CC BY {version}.0" for version in (2, 3, 4)]
        )
        patterns = [
            *abbreviations,
            f"Creative Commons {name}",
            f"creativecommons.org/licenses/{code}",
        ]
        templates += [Template(f"cc-{code}", pattern) for pattern in patterns]
    labels = sorted({label for label, _ in templates} - {"all-rights-reserved"})
    templates += [
        Template(label, f"SPDX-License-Identifier: {label}") for label in labels
    ]
    return tuple(dict.fromkeys(templates))

"""Licence notices recognized by the scanner. Braces mark key phrases, which must match word for word."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A licence label and its standard notice text."""

    label: str
    wording: str


# Unversioned names of the most common licence families.
FAMILY_NAMES = (
    Notice("gpl", "{GNU General Public License}"),
    Notice("apache", "{Apache License}"),
    Notice("cc-by", "{CC BY}"),
    Notice("mit", "{MIT License}"),
)

_GNU_GRANT = (
    "you can redistribute it and/or modify it under the terms of the {{GNU {name} License}} as published by the "
    "Free Software Foundation, either {{version {version}}} of the License"
)
_GNU_LICENSES = (
    ("gpl-2.0", "General Public", "2"),
    ("gpl-3.0", "General Public", "3"),
    ("lgpl-2.1", "Lesser General Public", "2.1"),
    ("lgpl-3.0", "Lesser General Public", "3"),
    ("agpl-3.0", "Affero General Public", "3"),
)
_CREATIVE_COMMONS_TERMS = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)

# Notices that name a licence and its version, or that quote its operative sentence.
SPECIFIC_NOTICES = (
    *(
        Notice(label, _GNU_GRANT.format(name=name, version=version))
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Notice(
            label, f"licensed under the {{GNU {name} License}}, {{version {version}}}"
        )
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Notice(f"cc-{code}-{version}", wording)
        for code, terms in _CREATIVE_COMMONS_TERMS
        for version in ("3.0", "4.0")
        for wording in (
            f"licensed under {{CC {code} {version}}}",
            f"This work is licensed under a {{Creative Commons {terms} {version}}} International License",
        )
    ),
    Notice("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    Notice(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}",
    ),
    Notice(
        "epl-2.0",
        "made available under the terms of the {Eclipse Public License} {2.0}",
    ),
    Notice("bsl-1.0", "Distributed under the {Boost Software License}, Version 1.0"),
    Notice(
        "mit-grant",
        "{Permission is hereby granted, free of charge}, to {any person obtaining a copy} of this",
    ),
    Notice(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted}",
    ),
    Notice(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee}",
    ),
    Notice(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Notice("cc0-1.0", "{CC0 1.0} Universal Public Domain Dedication"),
    Notice("all-rights-reserved", "{All rights reserved}"),
)

NOTICES = FAMILY_NAMES + SPECIFIC_NOTICES

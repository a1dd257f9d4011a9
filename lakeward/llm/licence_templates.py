"""Text templates for detecting well-known licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """A ``wording`` that identifies the licence ``label``.

    A match may differ slightly from the wording but must contain all ``key_phrases``. If there are
    none, the full wording is used as the only key phrase.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Phrases that identify a licence family wherever they appear.
MENTION_TEMPLATES = (
    LicenceTemplate("cc-by", "CC BY"),
    LicenceTemplate("gpl", "General Public License"),
    LicenceTemplate("reserved", "All rights reserved"),
)

# The GNU licences' short names, full names and versions.
_GNU_LICENCES = (
    ("gpl", "GNU General Public License", ("2", "3")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3")),
    ("agpl", "GNU Affero General Public License", ("3",)),
)
# The Creative Commons licences' short and full names, and their versions.
_CREATIVE_COMMONS_LICENCES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")


def _gnu_notices():
    for short_name, full_name, versions in _GNU_LICENCES:
        for version in versions:
            label = f"{short_name}-{float(version)}"
            key_phrases = (full_name, f"version {version}")
            yield LicenceTemplate(
                label, f"licensed under the {full_name}, version {version}", key_phrases
            )
            publisher = "as published by the Free Software Foundation"
            yield LicenceTemplate(
                label, f"{full_name} {publisher}, either version {version}", key_phrases
            )


def _creative_commons_notices():
    for short_name, full_name in _CREATIVE_COMMONS_LICENCES:
        for version in _CREATIVE_COMMONS_VERSIONS:
            label = f"cc-{short_name.lower()}-{version}"
            for title in (
                f"CC {short_name} {version}",
                f"Creative Commons {full_name} {version}",
            ):
                yield LicenceTemplate(label, f"licensed under {title}", (title,))


# Common one-line notices, and distinctive sentences from the licence texts themselves.
NOTICE_TEMPLATES = (
    LicenceTemplate("mit", "released under the MIT License", ("MIT License",)),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("hereby granted", "free of charge"),
    ),
    LicenceTemplate(
        "apache-2.0",
        "licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    LicenceTemplate(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenceTemplate("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    *_gnu_notices(),
    *_creative_commons_notices(),
)

"""Default license names and standard notices for license detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies the license `label`. A match may differ in any words except the `key_phrases`."""

    name: str
    label: str
    text: str
    key_phrases: tuple[str, ...]


def exact_phrase_template(text: str, label: str) -> LicenseTemplate:
    """Create a template that requires an exact phrase match."""
    return LicenseTemplate(text, label, text, (text,))


BASE_PHRASES = (
    exact_phrase_template("gnu general public license", "gpl"),
    exact_phrase_template("apache license", "apache"),
    exact_phrase_template("cc by", "cc-by"),
    exact_phrase_template("mit license", "mit"),
)

EXTRA_PHRASES = (
    exact_phrase_template("gnu lesser general public license", "lgpl"),
    exact_phrase_template("gnu affero general public license", "agpl"),
    exact_phrase_template("gnu free documentation license", "gfdl"),
    exact_phrase_template("gnu general public license version 2", "gpl-2.0"),
    exact_phrase_template("gnu general public license version 3", "gpl-3.0"),
    exact_phrase_template("apache license version 2.0", "apache-2.0"),
    exact_phrase_template("mozilla public license", "mpl"),
    exact_phrase_template("eclipse public license", "epl"),
    exact_phrase_template("creative commons attribution", "cc-by"),
    exact_phrase_template("cc by-nc", "cc-by-nc"),
    exact_phrase_template("cc by-nd", "cc-by-nd"),
    exact_phrase_template("cc by-sa", "cc-by-sa"),
    exact_phrase_template("cc0 1.0", "cc0"),
    exact_phrase_template("all rights reserved", "rights-reserved"),
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
    "option) any later version."
)

# The opening sentence of each license's standard file header.
NOTICES = (
    LicenseTemplate(
        "gpl 2 notice",
        "gpl-2.0",
        _GNU_NOTICE.format(2),
        ("GNU General Public License", "version 2"),
    ),
    LicenseTemplate(
        "gpl 3 notice",
        "gpl-3.0",
        _GNU_NOTICE.format(3),
        ("GNU General Public License", "version 3"),
    ),
    LicenseTemplate(
        "apache notice",
        "apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        ("Apache", "in compliance with"),
    ),
    LicenseTemplate(
        "mit grant",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "bsd grant",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "isc grant",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("with or without fee", "hereby granted"),
    ),
    LicenseTemplate(
        "mpl notice",
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense dedication",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered", "public domain"),
    ),
)

TEMPLATES = BASE_PHRASES + EXTRA_PHRASES + NOTICES

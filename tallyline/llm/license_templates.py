"""Templates for common license notices, using their publishers' wording."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license name and one of its notice texts, which must have at least three words."""

    license: str
    text: str


_CREATIVE_COMMONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# License names are SPDX identifiers where the notice is specific enough.
TEMPLATES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved."),
    LicenseTemplate("Apache-2.0", "under the Apache License, Version 2.0"),
    LicenseTemplate(
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied.",
    ),
    LicenseTemplate(
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    *(
        LicenseTemplate(f"CC-{terms}-4.0", f"CC {terms} 4.0")
        for terms in _CREATIVE_COMMONS
    ),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate("GPL-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("GPL-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("AGPL", "GNU Affero General Public License"),
    LicenseTemplate("LGPL", "GNU Lesser General Public License"),
    LicenseTemplate(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

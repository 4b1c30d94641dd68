"""Text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text and its label. ``verbatim`` templates are too short for fuzzy matching and must match exactly."""

    label: str
    text: str
    verbatim: bool = False


# The most common license references.
BASE_PHRASES = (
    LicenseTemplate("mit", "under the MIT license", verbatim=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", verbatim=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", verbatim=True),
)

# Additional license names.
PHRASES = (
    LicenseTemplate("gpl", "GNU General Public License", verbatim=True),
    LicenseTemplate("lgpl", "GNU Lesser General Public License", verbatim=True),
    LicenseTemplate("agpl", "GNU Affero General Public License", verbatim=True),
    LicenseTemplate("mpl", "Mozilla Public License", verbatim=True),
    LicenseTemplate("cc-by", "CC BY 4.0", verbatim=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", verbatim=True),
    LicenseTemplate("cc-by-nd", "CC BY-ND", verbatim=True),
    LicenseTemplate(
        "cc-by-nc", "Creative Commons Attribution-NonCommercial", verbatim=True
    ),
    LicenseTemplate("cc0", "CC0 1.0", verbatim=True),
    LicenseTemplate("all-rights-reserved", "All rights reserved", verbatim=True),
)

# Sentences from standard license notices. These also match when reworded, reordered or truncated.
NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    LicenseTemplate(
        "apache-2",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
        "License",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "gnu",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = BASE_PHRASES + PHRASES + NOTICES

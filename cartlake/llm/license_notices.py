"""Default phrases and templates for the license scan."""

# Phrases that explicitly name a license, mapped to their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Standard notices and opening clauses of public licenses, as (label, text) pairs.
TEMPLATES = (
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    ("gpl-2", "under the GNU General Public License, version 2"),
    ("gpl-3", "under the GNU General Public License, version 3"),
    ("lgpl-2.1", "under the GNU Lesser General Public License, version 2.1"),
    ("lgpl-3", "under the GNU Lesser General Public License, version 3"),
    ("agpl-3", "under the GNU Affero General Public License, version 3"),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    (
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    (
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    ("all-rights-reserved", "All rights reserved."),
)

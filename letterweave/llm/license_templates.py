"""Text templates matched by the license scan."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license text and the minimum similarity score a passage needs to match it."""

    label: str
    text: str
    min_score: float = 0.7


# These three phrases require a word-for-word match.
BASE_PHRASES = (
    Template("mit", "under the MIT License", 1.0),
    Template("apache-2", "Apache License, Version 2", 1.0),
    Template("cc-by-nc", "CC BY-NC", 1.0),
)

# The names and standard notices of common public licenses.
NOTICES = (
    Template("all-rights-reserved", "All rights reserved", 1.0),
    Template("agpl-3", "GNU Affero General Public License", 1.0),
    Template("gpl-2", "GNU General Public License, version 2", 1.0),
    Template("gpl-3", "GNU General Public License, version 3", 1.0),
    Template("lgpl", "GNU Lesser General Public License", 1.0),
    Template("cc-by", "CC BY 4.0", 1.0),
    Template("cc-by", "Creative Commons Attribution 4.0", 1.0),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0),
    Template("cc-by-sa", "CC BY-SA", 1.0),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0),
    Template("cc0", "CC0 1.0 Universal", 1.0),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = BASE_PHRASES + NOTICES

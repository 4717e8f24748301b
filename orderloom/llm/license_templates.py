"""Text templates used to detect licences."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence text pattern and the label assigned to its matches.

    A text matches when at least ``min_share`` of the words appear at or near their expected positions and every key
    phrase (a substring of ``wording``) appears contiguously. With ``min_share=1``, all words must be consecutive.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()
    min_share: float = 1.0


# Short licence mentions, which require an exact word-for-word match.
MENTIONS = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-sa", "creative commons attribution sharealike"),
    Template("cc-by", "cc by 4.0"),
    Template("cc-by", "creative commons attribution 4.0"),
    Template("cc0", "cc0 1.0"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("gpl-3", "gnu general public license version 3"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("mpl-2", "mozilla public license version 2"),
    Template("mit", "spdx-license-identifier: mit"),
    Template("apache-2", "spdx-license-identifier: apache-2.0"),
    Template("bsd", "spdx-license-identifier: bsd"),
    Template("gpl-2", "spdx-license-identifier: gpl-2.0"),
    Template("gpl-3", "spdx-license-identifier: gpl-3.0"),
    Template("all-rights-reserved", "all rights reserved"),
)

# Opening sentences of the standard notices. These use fuzzy matching because they are often slightly reworded.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        ("permission is hereby granted", "free of charge", "without restriction"),
        0.75,
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        ("apache license", "except in compliance"),
        0.75,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted provided"),
        0.75,
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee", "is hereby granted"),
        0.75,
    ),
    *(
        Template(
            f"gpl-{version}",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"General Public License as published by the Free Software Foundation, either version {version} of the "
            "License",
            ("gnu general public license", f"version {version}"),
            0.75,
        )
        for version in (2, 3)
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        ("mozilla public license", "2.0"),
        0.75,
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        ("free and unencumbered", "public domain"),
        0.75,
    ),
)

TEMPLATES = MENTIONS + NOTICES

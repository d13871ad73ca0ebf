"""Templates for common licence mentions and notices. Braces mark the mandatory phrases."""

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    text: str


# Licence family names, without a version.
MENTIONS = (
    Template("mit", "{MIT License}"),
    Template("apache", "{Apache License}"),
    Template("gpl", "{General Public License}"),
)

# Excerpts from published licence texts and standard notices.
_GRANTS = (
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "{without restriction}",
    ),
    Template("apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    Template("gpl-2.0", "licensed under the {GNU General Public License, version 2}"),
    Template("gpl-3.0", "licensed under the {GNU General Public License, version 3}"),
    Template(
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the "
        "{Free Software Foundation; either version 2} of the License",
    ),
    Template(
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the "
        "{Free Software Foundation, either version 3} of the License",
    ),
    Template("lgpl", "under the GNU {Lesser General Public License}"),
    Template("agpl", "under the GNU {Affero General Public License}"),
    Template(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    Template("epl", "under the terms of the {Eclipse Public License}"),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "{are permitted} provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template(
        "unlicense", "{free and unencumbered software} released into the public domain"
    ),
    Template("cc0-1.0", "{CC0 1.0} Universal"),
    Template("all-rights-reserved", "{All rights reserved}"),
)

# Creative Commons licence codes mapped to their full names.
_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

_CREATIVE_COMMONS = tuple(
    Template(f"cc-{code}-4.0", f"licensed under {{{name} 4.0}}")
    for code, full_name in _CREATIVE_COMMONS_TERMS.items()
    for name in (f"CC {code}", f"Creative Commons {full_name}")
)

_SPDX_TAGS = tuple(
    Template(label, f"{{SPDX-License-Identifier: {label}}}")
    for label in "mit apache-2.0 gpl-2.0 gpl-3.0 lgpl agpl mpl-2.0 bsd isc".split()
)

NOTICES = _GRANTS + _CREATIVE_COMMONS + _SPDX_TAGS

"""License detection templates: license names and the standard notices published by their stewards."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license name or notice to match, and the label to assign.

    Related notices may differ by only a word or two, too little for the similarity score to distinguish. `telling`
    is a regex for those distinguishing words, matched against lowercase words joined by single spaces. A span that
    does not match it falls back to the `family` label.
    """

    label: str
    text: str
    telling: str = ""
    family: str | None = None


# Names that identify a license family.
NAME_TEMPLATES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

_GNU_NOTICE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
    {name} as published by the Free Software Foundation, either version {version} of the License, or (at your option)
    any later version."""
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written permission."""
_CREATIVE_COMMONS = (
    "This work is licensed under a Creative Commons {terms} {version} License."
)
_CREATIVE_COMMONS_VERSIONS = ("3.0 Unported", "4.0 International")
# Each condition's name in the two versions above, and a regex for its spelling variants.
_CREATIVE_COMMONS_CONDITIONS = {
    "by": ("Attribution", "Attribution", "attribution"),
    "nc": ("NonCommercial", "NonCommercial", "non ?commercial"),
    "nd": ("NoDerivs", "NoDerivatives", r"no ?deriv\w*( works)?"),
    "sa": ("ShareAlike", "ShareAlike", "share ?alike"),
}
_RESTRICTED_CC_VARIANTS = ("by-nc", "by-nc-nd", "by-nc-sa", "by-nd", "by-sa")


def _build_creative_commons_templates(conditions: str) -> list[Template]:
    *names, patterns = zip(
        *(
            _CREATIVE_COMMONS_CONDITIONS[condition]
            for condition in conditions.split("-")
        )
    )
    templates = []
    for terms, version in zip(names, _CREATIVE_COMMONS_VERSIONS):
        label, version_pattern = f"cc-{conditions}", r"\d"
        if conditions not in _RESTRICTED_CC_VARIANTS:
            label = f"{label}-{version[:3]}"
            version_pattern = f"{version[0]} 0"
        text = _CREATIVE_COMMONS.format(terms="-".join(terms), version=version)
        templates.append(
            Template(
                label, text, " ".join([*patterns, version_pattern]), "creative-commons"
            )
        )
    return templates


def _build_gnu_template(label: str, work: str, name: str, version: str) -> Template:
    text = _GNU_NOTICE.format(work=work, name=name, version=version)
    return Template(
        label,
        text,
        f"gnu {name.lower().split()[0]} .* version {version.replace('.', ' ')} of",
        "gnu",
    )


NOTICE_TEMPLATES = (
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    Template("bsd-2-clause", _BSD_CONDITIONS),
    Template("bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    *(
        notice
        for conditions in ("by", *_RESTRICTED_CC_VARIANTS)
        for notice in _build_creative_commons_templates(conditions)
    ),
    *(
        Template(f"cc-{conditions}", f"CC {conditions.upper()}")
        for conditions in _RESTRICTED_CC_VARIANTS
    ),
    _build_gnu_template("agpl-3.0", "program", "Affero General Public License", "3"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    _build_gnu_template("gpl-2.0", "program", "General Public License", "2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    _build_gnu_template("gpl-3.0", "program", "General Public License", "3"),
    _build_gnu_template("lgpl-2.1", "library", "Lesser General Public License", "2.1"),
    _build_gnu_template("lgpl-3.0", "program", "Lesser General Public License", "3"),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions""",
    ),
    Template(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at""",
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
        for any purpose, commercial or non-commercial, and by any means.""",
    ),
)
TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES

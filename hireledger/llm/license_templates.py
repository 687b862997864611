"""Text templates for detecting licence declarations."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence phrase and its label. A ``base`` template requires an exact match and is always reported when found."""

    label: str
    text: str
    base: bool = False


def _gnu_notice(work_type: str, license_name: str) -> str:
    return (
        f"This {work_type} is free software: you can redistribute it and/or modify it under the terms of the GNU {license_name} "
        "as published by the Free Software Foundation"
    )


# Names, identifiers and the opening words of the standard notices of common licences.
TEMPLATES = (
    LicenseTemplate("mit", "MIT License", base=True),
    LicenseTemplate("apache", "Apache License", base=True),
    LicenseTemplate("gpl", "General Public License", base=True),
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("agpl", _gnu_notice("program", "Affero General Public License")),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache-2.0"),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License",
    ),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("bsd", "BSD 2-Clause"),
    LicenseTemplate("bsd", "BSD 3-Clause"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseTemplate("cc-by", "CC BY 3.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("gpl", _gnu_notice("program", "General Public License")),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("lgpl", _gnu_notice("library", "Lesser General Public License")),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("proprietary", "All rights reserved"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

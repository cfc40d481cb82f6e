"""Default templates for license detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

# Phrases for which every occurrence is counted, keyed by label.
BASE_PHRASES = {
    "cc-by": "CC BY",
    "gpl": "General Public License",
    "reserved": "All rights reserved",
}

# Names and standard notices of common licenses, keyed by label.
NOTICES = {
    "agpl": ["GNU Affero General Public License"],
    "apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
        " See the License for the specific language governing permissions and limitations under the License.",
    ],
    "bsd": [
        "BSD 2-Clause",
        "BSD 3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met: Redistributions of source code must retain the above copyright"
        " notice, this list of conditions and the following disclaimer.",
    ],
    "cc-by": ["Creative Commons Attribution"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": [
        "CC BY-ND",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "cc-by-sa": ["CC BY-SA", "CC BY-NC-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 1.0", "Creative Commons Zero"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl-2.0": [
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ],
    "gpl-3.0": [
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ],
    "gpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation"
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": [
        "MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of"
        " the Software",
    ],
    "mpl-2.0": [
        "Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the base phrases and notices as a DataFrame with ``label``, ``text`` and ``is_base`` columns."""
    rows = [(label, text, True) for label, text in BASE_PHRASES.items()]
    rows += [(label, text, False) for label, texts in NOTICES.items() for text in texts]
    literals = array(*[struct(*map(lit, row)) for row in rows])
    return (
        spark.range(1, numPartitions=1)
        .select(inline(literals))
        .toDF("label", "text", "is_base")
    )

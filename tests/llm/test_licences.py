"""Licence texts and headers as they stand in real files, wrapped and within comments."""

import pytest

from tidemark.llm.licences import file_licences

MIT = """MIT License

Copyright (c) 2020 Some Author

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD = """Copyright (c) 2020, Some Author
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice.
"""
APACHE = """
                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
"""
GPL_HEADER = """/* tool.c - does something
 * Copyright (C) 2020 Some Author
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */
int main(void) { return 0; }
"""
APACHE_HEADER = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
import os
"""


@pytest.fixture(scope="module")
def found(spark):
    rows = [("m/LICENSE", MIT), ("m/src/a.c", "int a;"), ("b/LICENSE.txt", BSD), ("b/x", None), ("a/LICENSE", APACHE), ("a/deep/er/x", ""),
            ("m/tool.c", GPL_HEADER), ("m/os.py", APACHE_HEADER), ("m/gpl2.c", GPL_HEADER.replace("version 3", "version 2")),
            ("n/essay", "A licence to fish is sold here.\nNobody needs permission.\n" * 50)]
    table = spark.createDataFrame(rows, "path string, text string")
    return {r["path"]: (r["licence"], r["origin"]) for r in file_licences(table).collect()}


def test_licence_files_are_found_and_inherited(found):
    assert found["m/LICENSE"] == found["m/src/a.c"] == ("MIT", "m/LICENSE")
    assert found["b/LICENSE.txt"] == found["b/x"] == ("BSD-3-Clause", "b/LICENSE.txt")
    assert found["a/LICENSE"] == found["a/deep/er/x"] == ("Apache-2.0", "a/LICENSE")


def test_headers_wrapped_in_comments_are_found(found):
    assert found["m/tool.c"] == ("GPL-3.0", "m/tool.c") and found["m/gpl2.c"] == ("GPL-2.0", "m/gpl2.c")
    assert found["m/os.py"] == ("Apache-2.0", "m/os.py")


def test_talk_of_licences_is_no_notice(found):
    assert found["n/essay"] == (None, None)

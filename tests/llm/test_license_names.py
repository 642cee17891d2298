"""Software that is named like a license isn't one."""

import pytest

from keyflow.llm.licenses import detect


@pytest.mark.parametrize("text, labels", [
    ("freebsd 13 runs on this server", []),
    ("apache 2.4.41 (ubuntu) server", []),
    ("apache 2 and a new bsd release", []),
    ("the original bsd of 1982", []),
    ("released under the new bsd license", ["bsd-3-clause"]),
    ("licensed under apache 2.0", ["apache-2.0"]),
    ("license: freebsd", ["bsd-2-clause"]),
    ("apache license, version 2.0", ["apache-2.0"]),
    ("apache-2.0 or mit license", ["apache-2.0", "mit"]),
    ("a 2-clause bsd file", ["bsd-2-clause"]),
    ("see the simplified bsd license.", ["bsd-2-clause"]),
    ("gpl v2, mpl 2.0.", ["gplv2", "mpl-2.0"]),
])
def test_names_alone(text, labels):
    assert [rule.label for _, _, rule in detect(text)] == labels

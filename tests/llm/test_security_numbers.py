"""Pseudonyms of social security numbers, all of them made up for this test."""

from __future__ import annotations

import random

from shelfwise.llm.pseudonyms import is_security_number, pseudonym


def test_every_valid_number_gets_a_valid_pseudonym_that_can_be_undone():
    pick, key = random.Random(11), b"test"
    numbers = {f"{pick.randrange(1000):03}-{pick.randrange(100):02}-{pick.randrange(10000):04}" for _ in range(5000)}
    valid = {n for n in numbers if is_security_number(n)}
    new = {n: pseudonym("security", n, key) for n in valid}
    assert all(is_security_number(x) and pseudonym("security", x, key, back=True) == n for n, x in new.items())
    assert len(set(new.values())) == len(valid)
    assert all(pseudonym("security", n, key) is None for n in numbers - valid)

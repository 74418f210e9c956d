"""Text made up for the tests."""

WORDS = "amber birch cedar delta ember fjord grove heron inlet juniper kelp lagoon maple north ocean pine quartz river stone tide".split()


def prose(seed: int, n: int) -> str:
    """n words that differ from seed to seed."""
    return " ".join(WORDS[(seed * 7 + k * k + k * seed) % len(WORDS)] + str((seed * 31 + k) % 97) for k in range(n))

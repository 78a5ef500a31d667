"""Parameters of the genetic route search."""

from __future__ import annotations

from dataclasses import dataclass

# Random stream IDs. Each draw's key includes one, which keeps draws for different purposes independent.
FIRST_POPULATION, BASELINE, TOURNAMENT, CROSSOVER, SWAP, REVERSAL = range(6)


@dataclass(frozen=True)
class SearchParams:
    """Hyperparameters and stopping criteria for the genetic algorithm.

    Attributes:
        seed: Seed for all random draws.
        population: Number of candidates in each generation of a new search.
        generations: Maximum generation that a search may reach.
        crossover: Probability that two parents are recombined instead of copied.
        swap: Probability of swapping two stops in a child.
        reversal: Probability of reversing a segment of a child.
        elite: Number of shortest candidates carried over to the next generation unchanged.
        tournament: Number of candidates in each parent selection tournament.
        patience: Number of generations without strict improvement before a search stops early.
    """

    seed: int = 42
    population: int = 100
    generations: int = 300
    crossover: float = 0.90
    swap: float = 0.20
    reversal: float = 0.10
    elite: int = 2
    tournament: int = 4
    patience: int = 60

    def __post_init__(self) -> None:
        for name in ("population", "generations", "tournament", "patience"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        for name in ("crossover", "swap", "reversal"):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(f"{name} must be a probability")
        if self.elite < 0:
            raise ValueError("elite must not be negative")


DEFAULT_SEARCH = SearchParams()

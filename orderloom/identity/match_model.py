"""Estimate match probabilities for record pairs with the Fellegi-Sunter (1969) model.

The u probabilities (outcome frequencies among non-matches) are estimated from all pairs. The m
probabilities (outcome frequencies among matches) are learned without labels by expectation
maximisation (EM). The model needs only aggregate pair counts per comparison pattern.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

# Initial probability of each comparison outcome, given that the records match.
# Email and address form one comparison: households share both, so they are not independent.
INITIAL_M_PROBABILITIES = {
    "name_match": {"same": 0.85, "similar": 0.14, "different": 0.01},
    "birthday_match": {"same": 0.99, "different": 0.01},
    "contact_match": {"both": 0.70, "email": 0.14, "address": 0.14, "neither": 0.02},
}
COMPARISONS = tuple(INITIAL_M_PROBABILITIES)
# Outcome for a missing field, which is not evidence for or against a match.
UNKNOWN = "unknown"
# Weight of the prior, as an equivalent number of observed pairs.
PRIOR_WEIGHT = 20
EM_ITERATIONS = 30

# One outcome per comparison.
ComparisonPattern = tuple[str, ...]
OutcomeFrequencies = Mapping[str, Mapping[str, float]]


def _smoothed_frequencies(
    pattern_counts: Mapping[ComparisonPattern, float],
    prior: OutcomeFrequencies,
    prior_weight: float,
) -> OutcomeFrequencies:
    """Return outcome frequencies per comparison, smoothed by ``prior`` and excluding unknowns."""
    frequencies = {}
    for position, (comparison, prior_frequencies) in enumerate(prior.items()):
        outcome_counts = {
            outcome: prior_weight * frequency
            for outcome, frequency in prior_frequencies.items()
        }
        for pattern, count in pattern_counts.items():
            if pattern[position] != UNKNOWN:
                outcome_counts[pattern[position]] += count
        total_count = sum(outcome_counts.values())
        frequencies[comparison] = {
            outcome: count / total_count for outcome, count in outcome_counts.items()
        }
    return frequencies


def match_probabilities(
    pattern_counts: Mapping[ComparisonPattern, float],
    baseline_counts: OutcomeFrequencies,
    record_count: int,
) -> dict[ComparisonPattern, float]:
    """Estimate the match probability of each comparison pattern in ``pattern_counts``."""
    # Add a pseudocount of 0.5 so that no outcome has zero probability among non-matches.
    smoothed_counts = {
        comparison: {outcome: count + 0.5 for outcome, count in outcomes.items()}
        for comparison, outcomes in baseline_counts.items()
    }
    u_probabilities = _smoothed_frequencies({}, smoothed_counts, prior_weight=1)
    total_pairs = max(record_count * (record_count - 1) / 2, 1)

    m_probabilities, match_count = (
        INITIAL_M_PROBABILITIES,
        sum(pattern_counts.values()) / 2,
    )
    posteriors = {}
    for _ in range(EM_ITERATIONS):
        for pattern in pattern_counts:
            likelihood_ratio = math.prod(
                m_probabilities[comparison][outcome]
                / u_probabilities[comparison][outcome]
                for comparison, outcome in zip(COMPARISONS, pattern)
                if outcome != UNKNOWN
            )
            odds = likelihood_ratio * match_count / total_pairs
            posteriors[pattern] = odds / (1 + odds)
        expected_matches = {
            pattern: count * posteriors[pattern]
            for pattern, count in pattern_counts.items()
        }
        m_probabilities, match_count = _smoothed_frequencies(
            expected_matches, INITIAL_M_PROBABILITIES, PRIOR_WEIGHT
        ), sum(expected_matches.values())
    return posteriors

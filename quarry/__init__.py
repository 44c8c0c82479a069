"""quarry: everyday analytics jobs on Spark DataFrames.

Profiling and cleaning, chart-ready aggregates, feature preparation,
classification and evaluation, isolation-forest anomaly scoring, lexicon
sentiment, item-based recommendations, A/B testing and daily time series,
each written as DataFrame operators that Catalyst can plan and that scale
with the input tables.
"""

__version__ = "0.1.0"

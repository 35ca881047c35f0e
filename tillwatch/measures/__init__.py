"""The individual measures behind the weekly reports, computed for all brands, stores or items.

Reports show only rows that pass a threshold. These views support drill-down: they show how a value is
derived and how it compares with the rest of the population.
"""

"""DataFrame operators: each takes DataFrames and returns a DataFrame, lazily.

Modules follow the work: ``interest_ledger`` and ``securities`` clean the
two exports; ``assumptions`` validates scenarios and fills schedules;
``curves`` builds GDP, rate, share and inflation curves; ``flows`` turns
yearly amounts into monthly flows; ``calibration`` rescales history and fits
issuance shares; ``rollforward`` carries the balances; ``reports`` and
``checks`` summarize and verify the results.
"""

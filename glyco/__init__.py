"""glyco: diabetes-risk analytics on Spark DataFrames.

The package harmonises and validates health records, derives laboratory,
physical and demographic features, scores and fuses one model per domain,
applies clinical decision rules, explains the scores, scores new intake
submissions incrementally and evaluates models with discrimination,
calibration, bootstrap, ablation and fairness analyses.

It is a research tool, not a diagnostic device.

Layout:

- ``glyco.sources``   readers with declared schemas, model tables, sinks
- ``glyco.functions`` column expressions (parsing, rules, features, rounding)
- ``glyco.operators`` DataFrame-in, DataFrame-out operators
- ``glyco.plans``     runnable jobs over a folder of tables
- ``glyco.streaming`` incremental scoring of a growing intake table
"""

__version__ = "0.1.0"

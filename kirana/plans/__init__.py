"""Named jobs: each loads its tables from a folder of ``<table>.parquet`` files and answers one question.

``orders``     order-database filters, joins and reports
``catalogue``  catalogue profiling, imputation, de-duplication, prices and CSV files
``integrity``  integrity checks of the order tables
``changes``    defaults, validation, appends, stock movements, status merges and layouts
``sheet``      the raw sales sheet: typed import under a spaced view name, and reports
``feeds``      status-log, incoming-batch, stock-movement and sketch reports
``jobs``       end-to-end jobs: cleaning the catalogue, loading the order tables, placing a batch
``accounts``   accounts of one person merged, customers scored by what they bought
``stock``      daily stock balances, stock shared out among pending orders
``replay``     replaying every incoming batch in order, all or nothing, resumably

Every ``*_SQL`` constant states the same answer as the job of the same name, in SQL over views
named after the tables.
"""

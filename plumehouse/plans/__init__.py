"""The lakehouse's data products, each implemented as a DataFrame transformation.

Arguments are named after the table they expect: ``raw`` is a landed table, ``readings`` the refined readings,
``weather`` the refined weather, ``wide`` its one-column-per-variable form, ``history`` the refined archive,
``stations`` the station dimension and ``fact`` the fact table.
"""

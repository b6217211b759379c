"""DataFrame operators: listens, dictionaries, statistics, model, blends, ranking, catalogue."""

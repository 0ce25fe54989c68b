"""DataFrame operators: star-schema builders, ids, rules, ordered steps, sketches, graphs."""

"""Jobs, one package per domain. Each package has a `queries` module that runs them on a directory of tables."""

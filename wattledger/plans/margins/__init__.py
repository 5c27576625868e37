"""Gas plant economics: spreads by load block and scenario, tail risk and dispatch value."""

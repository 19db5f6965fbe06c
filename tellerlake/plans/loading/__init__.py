"""Load landing files into the warehouse: validation, loading, audits and maintenance."""

"""Writers that commit output atomically, so interrupted jobs can be safely rerun."""

"""Table settings: validation rules, stored configuration, and change requests."""

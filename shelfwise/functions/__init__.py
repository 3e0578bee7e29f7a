"""Column expressions and small dimension builders."""

"""Column expressions shared by the operators (all built-in, JVM-side)."""

from encore.functions.expr import *

"""Plans of the warehouse: the cleansed and published layers, the checks,
the cube reports, the load pipeline and the catalogue of named reports."""

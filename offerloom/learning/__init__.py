"""Models trained on the catalogue.

Model state that grows with the data, such as per-product or per-seller statistics, is stored in
tables and applied with joins. MLlib is used only for fixed-size models.
"""

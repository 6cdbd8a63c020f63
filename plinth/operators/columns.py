"""Map listing files with varying column names to the common schema."""

from pyspark.sql import DataFrame

from plinth.functions.sql import derive_columns

# Canonical column name -> aliases used in exports, in order of preference.
COLUMN_ALIASES = {
    "bhk": ("bedroom", "bedrooms", "bedroomd", "bed"),
    "bathroom": ("bath", "baths", "bathd", "washrooms"),
    "area": ("sq_ft", "area_sqft", "sqft", "carpet_area", "ressize", "casqft"),
    "price": ("price_in_rs", "total_price", "priced"),
    "nearbylocations": ("nearbylocation", "nearby", "landmarkdetails"),
    "furnish": ("furnishing", "furnish_status", "furnishstatus", "furnishedd"),
    "age": ("age_of_property", "ageproperty", "possession", "acd"),
    "locality": ("localityname", "lmtdname"),
    "sector": ("societyname", "prjname"),
    "balcony": ("balconiesd",),
    "lat": ("latitude",),
    "lng": ("longitude", "lon"),
}

# Columns required downstream. Missing ones are added as null strings or zeros.
NULL_DEFAULT_COLUMNS = (
    "bhk bathroom balcony floor total_floors age furnish amenities sector nearbylocations "
    "parking facing is_near_coaching"
).split()
ZERO_DEFAULT_COLUMNS = {"lat": "0D", "lng": "0D", "rera_approved": "0"}


def standardize(listings: DataFrame) -> DataFrame:
    """Normalize column names, resolve aliases and add missing columns. Values are left unchanged.

    An alias is used only if its canonical column is missing, so no column is overwritten. The exception
    is `folder_city`, which replaces the row's own `city` because it is more reliable.
    """
    names: list[str] = []
    for index, name in enumerate(listings.columns):
        normalized_name = name.strip().lower().replace(" ", "_")
        names.append(
            f"{normalized_name}_{index}"
            if normalized_name in names
            else normalized_name
        )
    for column, aliases in COLUMN_ALIASES.items():
        matches = [name for name in (column, *aliases) if name in names]
        if matches:
            names[names.index(matches[0])] = column

    renamed_df = listings if names == listings.columns else listings.toDF(*names)
    if "folder_city" in names:
        renamed_df = renamed_df.drop("city").withColumnRenamed("folder_city", "city")
    defaults = (
        dict.fromkeys(NULL_DEFAULT_COLUMNS, "string(NULL)") | ZERO_DEFAULT_COLUMNS
    )
    missing_columns = {
        column: value for column, value in defaults.items() if column not in names
    }
    return (
        derive_columns(renamed_df, **missing_columns) if missing_columns else renamed_df
    )
